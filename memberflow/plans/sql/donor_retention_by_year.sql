WITH gifts AS (
  SELECT DISTINCT id, contact_id, year(receive_date) AS y, total_amount FROM contribution
  WHERE contribution_status_id = 1 AND total_amount > 0 AND contribution_type_id IN (3, 5, 6, 8, 11, 18, 19, 25, 27, 44)),
d AS (SELECT contact_id, y, sum(total_amount) AS amount FROM gifts GROUP BY ALL),
s AS (
  SELECT y, amount, CASE WHEN contact_id IN (SELECT contact_id FROM d p WHERE p.y = d.y - 1 AND p.contact_id = d.contact_id) THEN 'retained'
    WHEN EXISTS (SELECT 1 FROM d p WHERE p.contact_id = d.contact_id AND p.y < d.y) THEN 'returning' ELSE 'new' END AS status FROM d
  UNION ALL
  SELECT y + 1, amount, 'lapsed' FROM d
  WHERE y < (SELECT max(y) FROM d) AND NOT EXISTS (SELECT 1 FROM d n WHERE n.contact_id = d.contact_id AND n.y = d.y + 1))
SELECT y::INT AS year, status, count(*) AS donors, sum(amount)::DECIMAL(30,2) AS amount FROM s GROUP BY y, status
