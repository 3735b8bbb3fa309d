WITH pe AS (SELECT contact_id, arg_min(email, id) AS email FROM email WHERE is_primary GROUP BY contact_id)
SELECT c.id AS contact_id, pe.email, CASE WHEN pe.email IS NOT NULL THEN 'sent' ELSE 'no_email' END AS outcome
FROM contact c LEFT JOIN pe ON pe.contact_id = c.id
WHERE NOT c.is_deleted AND NOT c.is_deceased AND NOT c.do_not_email
