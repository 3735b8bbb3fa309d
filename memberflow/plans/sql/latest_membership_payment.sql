WITH pairs AS (SELECT DISTINCT contact_id, membership_type_id FROM membership),
links AS (
  SELECT DISTINCT m.contact_id, m.membership_type_id, b.contribution_id
  FROM membership m JOIN membership_payment b ON b.membership_id = m.id),
pay AS (SELECT DISTINCT id, receive_date, total_amount FROM contribution),
ranked AS (
  SELECT l.contact_id, l.membership_type_id, p.id, p.total_amount,
         row_number() OVER (PARTITION BY l.contact_id, l.membership_type_id
                            ORDER BY p.receive_date DESC NULLS LAST, p.id DESC) AS rn
  FROM links l JOIN pay p ON p.id = l.contribution_id)
SELECT q.contact_id, q.membership_type_id, r.id AS contribution_id,
  CASE WHEN r.id IS NOT NULL THEN coalesce(r.total_amount, 0.00)
       WHEN EXISTS (SELECT 1 FROM links l WHERE l.contact_id = q.contact_id
                    AND l.membership_type_id = q.membership_type_id) THEN 0.00 END::DECIMAL(20,2) AS amount
FROM pairs q LEFT JOIN ranked r ON r.contact_id = q.contact_id AND r.membership_type_id = q.membership_type_id AND r.rn = 1
