WITH pa AS (
  SELECT contact_id, arg_min(struct_pack(id, street_address, city, state_province, postal_code, country_id), id) AS a
  FROM address WHERE is_primary GROUP BY contact_id),
pe AS (SELECT contact_id, arg_min(email, id) AS email FROM email WHERE is_primary GROUP BY contact_id)
SELECT c.id AS contact_id, c.contact_type, c.display_name, c.first_name, c.last_name, c.organization_name,
  pa.a.id AS address_id, pa.a.street_address, pa.a.city, pa.a.state_province, pa.a.postal_code, pa.a.country_id,
  pe.email, e.organization_name AS employer_name, c.region, c.chapters
FROM contact c LEFT JOIN pa ON pa.contact_id = c.id LEFT JOIN pe ON pe.contact_id = c.id
LEFT JOIN contact e ON e.id = c.employer_id
