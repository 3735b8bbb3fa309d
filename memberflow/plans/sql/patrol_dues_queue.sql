WITH pay AS (SELECT DISTINCT id, contact_id, total_amount, receive_date
             FROM contribution WHERE contribution_status_id = 1 AND thankyou_date IS NULL AND total_amount >= 0
               AND contribution_type_id = 29)
SELECT p.id AS contribution_id, p.contact_id, p.total_amount, p.receive_date,
  EXISTS (SELECT 1 FROM address a WHERE a.contact_id = p.contact_id AND a.is_primary) AS has_address
FROM pay p
WHERE NOT EXISTS (SELECT 1 FROM address a WHERE a.contact_id = p.contact_id)
   OR EXISTS (SELECT 1 FROM address a WHERE a.contact_id = p.contact_id AND a.is_primary)
