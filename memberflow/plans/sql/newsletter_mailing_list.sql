WITH aud AS (
  SELECT contact_id, 'a' AS segment, max(end_date) AS end_date FROM membership
  WHERE end_date >= DATE '2013-03-31' AND status_id NOT IN (5,6,7) AND owner_membership_id IS NULL GROUP BY 1
  UNION ALL
  SELECT id, 'b', NULL FROM contact WHERE comp_end_date >= TIMESTAMP '2013-03-31 00:00:00'
  UNION ALL
  SELECT contact_id, 'c', max(end_date) FROM membership
  WHERE end_date BETWEEN DATE '2012-10-01' AND DATE '2013-03-30' AND status_id NOT IN (5,6,7) AND owner_membership_id IS NULL
  GROUP BY 1
  UNION ALL
  SELECT DISTINCT contact_id, 'd', NULL FROM contribution
  WHERE receive_date >= TIMESTAMP '2011-10-01 00:00:00' AND contact_id NOT IN (SELECT contact_id FROM membership)),
addr AS (
  SELECT contact_id, arg_min(struct_pack(id, street_address, supplemental_address_1, city, state_province, postal_code,
         postal_code_suffix, country_id), id) AS a
  FROM address WHERE is_primary AND street_address IS NOT NULL AND street_address <> ''
    AND country_id IS NOT NULL AND country_id <> 1039 GROUP BY contact_id, country_id = 1228),
pe AS (SELECT contact_id, arg_min(email, id) AS email FROM email WHERE is_primary GROUP BY contact_id)
SELECT c.id AS contact_id, aud.segment, CASE WHEN addr.a.country_id = 1228 THEN 'u' ELSE 'i' END AS country_class,
  aud.end_date, addr.a.id AS address_id, c.first_name, c.last_name, c.organization_name, addr.a.street_address,
  addr.a.supplemental_address_1, addr.a.city, addr.a.state_province, addr.a.postal_code, addr.a.postal_code_suffix,
  addr.a.country_id, pe.email
FROM aud JOIN contact c ON c.id = aud.contact_id JOIN addr ON addr.contact_id = c.id
LEFT JOIN pe ON pe.contact_id = c.id
WHERE NOT c.is_deleted AND c.do_not_mail = false
  AND (c.newsletter IS NULL OR lower(c.newsletter) IN ('always', 'automatic'))
