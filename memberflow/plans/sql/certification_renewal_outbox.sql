WITH pe AS (
  SELECT contact_id, arg_min(email, id) AS email FROM email WHERE is_primary GROUP BY contact_id),
m AS (
  SELECT m.*,
    CASE WHEN m.end_date BETWEEN DATE '2013-03-31' AND DATE '2013-05-30' THEN 'r'
         WHEN m.end_date BETWEEN DATE '2013-01-31' AND DATE '2013-03-29' THEN 'l' END AS segment
  FROM membership m JOIN contact c ON c.id = m.contact_id
  WHERE m.membership_type_id IN (14,15,16) AND m.status_id NOT IN (5,6,7)
    AND m.owner_membership_id IS NULL AND m.is_test IS NOT TRUE
    AND NOT c.is_deleted AND NOT c.is_deceased AND NOT c.do_not_email
    AND (c.send_renewals IS NULL OR c.send_renewals))
SELECT m.id AS membership_id, m.contact_id, m.segment, pe.email,
  (CASE m.segment WHEN 'r' THEN 232 ELSE 233 END)::INTEGER AS template_id,
  t.label AS membership_type, m.end_date
FROM m JOIN pe ON pe.contact_id = m.contact_id
LEFT JOIN option_value t ON t.option_group_id = 101 AND t.value = CAST(m.membership_type_id AS VARCHAR)
WHERE m.segment IS NOT NULL AND pe.email IS NOT NULL
