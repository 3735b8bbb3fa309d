WITH pay AS (SELECT DISTINCT id, contact_id, contribution_type_id, total_amount, receive_date, contribution_page_id
             FROM contribution WHERE contribution_status_id = 1 AND thankyou_date IS NULL AND total_amount > 0
               AND receive_date >= TIMESTAMP '2010-01-01 00:00:00'),
g AS (SELECT contribution_id, min(product_id) AS g FROM contribution_product GROUP BY 1),
seg AS (SELECT * FROM (VALUES ('a', [3,5,6,8,11,18,19,25,27,44]), ('c', [23,24,43])) s(segment, types)),
q AS (
  SELECT s.segment, p.id AS contribution_id, p.contact_id, p.contribution_type_id, p.total_amount, p.receive_date,
    (CASE WHEN g.g IS NULL OR g.g IN (0, 27) THEN 0 ELSE g.g END)::BIGINT AS gift, p.contribution_page_id
  FROM pay p JOIN seg s ON list_contains(s.types, p.contribution_type_id) LEFT JOIN g ON g.contribution_id = p.id
  WHERE EXISTS (SELECT 1 FROM address a WHERE a.contact_id = p.contact_id AND a.is_primary
                AND a.country_id IS NOT NULL AND a.country_id <> 1039))
SELECT segment, contribution_id, contact_id, contribution_type_id, total_amount, receive_date, gift FROM q
WHERE NOT (segment = 'a' AND coalesce(total_amount < 250 AND contribution_page_id > 0 AND gift = 0, false))
