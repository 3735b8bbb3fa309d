WITH pay AS (SELECT DISTINCT id, contact_id, contribution_type_id, total_amount
             FROM contribution WHERE contribution_status_id = 1 AND thankyou_date IS NULL AND total_amount >= 0
               AND contribution_type_id IN (2, 28, 31, 32)),
g AS (SELECT contribution_id, min(product_id) AS g FROM contribution_product GROUP BY 1)
SELECT p.id AS contribution_id, p.contact_id, p.contribution_type_id, p.total_amount, g.g AS gift
FROM pay p LEFT JOIN g ON g.contribution_id = p.id
WHERE (g.g IS NULL OR g.g IN (0, 3, 14))
  AND EXISTS (SELECT 1 FROM address a WHERE a.contact_id = p.contact_id AND a.is_primary AND a.country_id = 1228)
