WITH directory AS (
  SELECT DISTINCT CASE WHEN coalesce(nick_name, '') = '' THEN organization_name ELSE organization_name || ' (' || nick_name || ')' END AS label
  FROM contact c WHERE NOT is_deleted AND revenue_sharing
    AND id IN (SELECT contact_id FROM membership WHERE membership_type_id = 11 AND status_id IN (1, 2))),
quarters AS (SELECT unnest(generate_series(DATE '2011-04-01', DATE '2013-03-31', INTERVAL 3 MONTH))::DATE AS quarter),
pay AS (
  SELECT DISTINCT ON (id) chapter, date_trunc('quarter', receive_date)::DATE AS quarter, coalesce(total_amount, 0) AS amount FROM contribution
  WHERE contribution_type_id = 28 AND contribution_status_id = 1 AND receive_date >= TIMESTAMP '2011-04-01' AND receive_date < TIMESTAMP '2013-04-01'),
s AS (
  SELECT d.label, q.quarter, count(p.amount) AS payments, coalesce(sum(p.amount), 0) AS total
  FROM directory d CROSS JOIN quarters q LEFT JOIN pay p ON p.chapter = d.label AND p.quarter = q.quarter GROUP BY ALL)
SELECT label, quarter, payments, total::DECIMAL(30,2) AS total, (total * 0.6)::DECIMAL(32,3) AS national_share,
  (total * 0.4)::DECIMAL(32,3) AS chapter_share, (sum(total) OVER (PARTITION BY label ORDER BY quarter) * 0.4)::DECIMAL(32,3) AS balance
FROM s
