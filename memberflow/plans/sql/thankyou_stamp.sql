WITH pay AS (SELECT DISTINCT id, contact_id, contribution_type_id, total_amount, receive_date, contribution_page_id
             FROM contribution WHERE contribution_status_id = 1 AND thankyou_date IS NULL AND total_amount > 0
               AND receive_date >= TIMESTAMP '2010-01-01 00:00:00' AND contribution_type_id IN (3,5,6,8,11,18,19,25,27,44)),
g AS (SELECT contribution_id, min(product_id) AS g FROM contribution_product GROUP BY 1),
q AS (
  SELECT p.*, (CASE WHEN g.g IS NULL OR g.g IN (0, 27) THEN 0 ELSE g.g END) AS gift,
    ov.label AS type_label
  FROM pay p LEFT JOIN g ON g.contribution_id = p.id
  LEFT JOIN option_value ov ON ov.option_group_id = 102 AND ov.value = CAST(p.contribution_type_id AS VARCHAR)
  WHERE EXISTS (SELECT 1 FROM address a WHERE a.contact_id = p.contact_id AND a.is_primary
                AND a.country_id IS NOT NULL AND a.country_id <> 1039)),
q2 AS (
  SELECT *, coalesce(trim(string_split(type_label, ':')[2]), type_label) AS short FROM q
  WHERE NOT coalesce(total_amount < 250 AND contribution_page_id > 0 AND gift = 0, false)),
q3 AS (
  SELECT *, CASE WHEN short IN ('Corporate Sponsorship', 'California') THEN 'Fulfillment: Corporate'
                 WHEN short = 'Public Lands Initiative' THEN 'Fulfillment: Public Lands'
                 WHEN total_amount >= 250 THEN 'Fulfillment: Major Donor'
                 ELSE 'Fulfillment: Standard Donation' END AS title FROM q2),
batch AS (
  SELECT id FROM q3 WHERE title IN (SELECT msg_title FROM msg_template)
  ORDER BY gift, total_amount, id LIMIT 300),
c AS (SELECT DISTINCT id, thankyou_date FROM contribution)
SELECT id, CASE WHEN thankyou_date IS NULL AND id IN (SELECT id FROM batch) THEN TIMESTAMP '2013-04-01 09:00:00'
                ELSE thankyou_date END AS thankyou_date
FROM c
