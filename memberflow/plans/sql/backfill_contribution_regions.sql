WITH pa AS (SELECT contact_id, min(id) AS address_id FROM address WHERE is_primary GROUP BY contact_id),
p AS (
  SELECT r.id AS region_id, r.region, trim(x.p) AS prefix
  FROM contact r, unnest(string_split(r.postal_prefixes, ',')) AS x(p) WHERE r.contact_sub_type = 'Region'),
reg AS (
  SELECT a.id AS address_id, arg_min(p.region, p.region_id) AS region
  FROM address a JOIN p ON p.prefix <> '' AND starts_with(trim(a.postal_code), p.prefix)
  WHERE a.is_primary AND a.postal_code IS NOT NULL AND trim(a.postal_code) <> '' GROUP BY a.id),
payer AS (SELECT pa.contact_id, reg.region AS matched_region FROM pa JOIN reg ON reg.address_id = pa.address_id),
rows AS (
  SELECT DISTINCT id, contact_id, chapter, region FROM contribution
  WHERE contribution_type_id = 28 AND chapter IN ('At Large', 'Unassigned') AND (region IS NULL OR region IN ('', 'None')))
SELECT r.id AS contribution_id, r.region AS old_region, y.matched_region AS new_region, r.chapter
FROM rows r JOIN payer y ON y.contact_id = r.contact_id
