WITH pa AS (
  SELECT contact_id, arg_min(struct_pack(id, street_address, supplemental_address_1, city, state_province,
         postal_code, postal_code_suffix, country_id), id) AS a
  FROM address WHERE is_primary GROUP BY contact_id),
needs AS (SELECT c.id FROM contact c LEFT JOIN pa ON pa.contact_id = c.id
          WHERE pa.a IS NULL OR pa.a.street_address IS NULL OR pa.a.street_address = ''),
donor AS (
  SELECT e.employer_id AS contact_id, max(e.id) AS employee_id FROM contact e JOIN pa ON pa.contact_id = e.id
  WHERE pa.a.state_province IS NOT NULL GROUP BY 1)
SELECT n.id AS contact_id, d.employee_id, pa.a.id AS address_id, pa.a.street_address, pa.a.supplemental_address_1,
  pa.a.city, pa.a.state_province, pa.a.postal_code, pa.a.postal_code_suffix, pa.a.country_id
FROM needs n JOIN donor d ON d.contact_id = n.id JOIN pa ON pa.contact_id = d.employee_id
