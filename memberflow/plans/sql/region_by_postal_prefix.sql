WITH p AS (
  SELECT r.id AS region_id, r.region, trim(x.p) AS prefix
  FROM contact r, unnest(string_split(r.postal_prefixes, ',')) AS x(p)
  WHERE r.contact_sub_type = 'Region'),
p2 AS (SELECT * FROM p WHERE prefix <> ''),
a AS (SELECT id, contact_id, postal_code, trim(postal_code) AS code FROM address
      WHERE is_primary AND postal_code IS NOT NULL AND trim(postal_code) <> '')
SELECT a.id AS address_id, a.contact_id, a.postal_code, min(p2.region_id) AS region_id,
       arg_min(p2.region, p2.region_id) AS region
FROM a JOIN p2 ON starts_with(a.code, p2.prefix)
GROUP BY a.id, a.contact_id, a.postal_code
