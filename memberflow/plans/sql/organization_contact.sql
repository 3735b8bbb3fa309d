WITH rel AS (
  SELECT r.* FROM relationship r
  WHERE r.is_active AND (r.end_date IS NULL OR r.end_date >= DATE '2013-03-31')),
p17 AS (SELECT contact_id_b AS org, min(contact_id_a) AS pid FROM rel WHERE relationship_type_id = 17 GROUP BY 1),
p4 AS (SELECT r.contact_id_b AS org, min(r.contact_id_a) AS pid FROM rel r JOIN contact p ON p.id = r.contact_id_a
       WHERE r.relationship_type_id = 4 AND NOT p.is_deleted GROUP BY 1),
pe AS (SELECT contact_id, arg_min(email, id) AS email FROM email WHERE is_primary GROUP BY contact_id)
SELECT o.id AS organization_id, coalesce(p17.pid, p4.pid) AS person_id,
  CASE WHEN p17.pid IS NULL AND p4.pid IS NULL THEN 'Friend of the Trails' ELSE per.first_name END AS first_name,
  per.last_name,
  CASE WHEN p17.pid IS NULL AND p4.pid IS NOT NULL THEN pe.email END AS email,
  CASE WHEN p17.pid IS NOT NULL THEN 'primary_contact' WHEN p4.pid IS NOT NULL THEN 'employee' ELSE 'default' END AS via
FROM contact o LEFT JOIN p17 ON p17.org = o.id LEFT JOIN p4 ON p4.org = o.id
LEFT JOIN contact per ON per.id = coalesce(p17.pid, p4.pid)
LEFT JOIN pe ON pe.contact_id = coalesce(p17.pid, p4.pid)
WHERE o.contact_type = 'Organization'
