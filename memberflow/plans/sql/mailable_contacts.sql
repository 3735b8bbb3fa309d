SELECT c.id AS contact_id, arg_min(a.id, a.id) AS address_id, arg_min(a.country_id, a.id) AS country_id
FROM contact c JOIN address a ON a.contact_id = c.id
WHERE NOT c.is_deleted AND c.do_not_mail = false AND a.is_primary
  AND a.street_address IS NOT NULL AND a.street_address <> ''
GROUP BY c.id
