WITH pe AS (
  SELECT contact_id, arg_min(email, id) AS email FROM email WHERE is_primary GROUP BY contact_id),
m AS (
  SELECT m.*, c.region AS cregion,
    CASE WHEN m.end_date BETWEEN DATE '2013-01-31' AND DATE '2013-05-30'
              AND m.membership_type_id IN (1,2,3,4,5,7,8,9,10) THEN 'r'
         WHEN m.end_date BETWEEN DATE '2011-09-30' AND DATE '2012-09-29'
              AND m.membership_type_id IN (1,5) THEN 'l' END AS segment
  FROM membership m JOIN contact c ON c.id = m.contact_id
  WHERE m.status_id NOT IN (5,6,7) AND m.owner_membership_id IS NULL AND m.is_test IS NOT TRUE
    AND NOT c.is_deleted AND NOT c.is_deceased AND NOT c.do_not_email
    AND (c.send_renewals IS NULL OR c.send_renewals)
    AND EXISTS (SELECT 1 FROM address a WHERE a.contact_id = m.contact_id AND a.is_primary
                AND a.country_id IS NOT NULL AND a.country_id <> 1039))
SELECT m.id AS membership_id, m.contact_id, m.segment, pe.email,
  (CASE WHEN m.segment = 'l' THEN 14
        WHEN m.membership_type_id IN (1,5) AND lower(trim(m.cregion)) = 'cascadia' THEN 12
        WHEN m.membership_type_id IN (1,5) THEN 9
        WHEN m.membership_type_id IN (2,3) THEN 27
        WHEN m.membership_type_id = 9 THEN 30
        WHEN m.membership_type_id = 8 THEN 32
        WHEN m.membership_type_id IN (7,10) THEN 11
        WHEN m.membership_type_id = 4 THEN 10 END)::INTEGER AS template_id,
  m.status_id, m.membership_type_id, t.label AS membership_type, m.join_date, m.start_date, m.end_date,
  m.reminder_date, m.source
FROM m JOIN pe ON pe.contact_id = m.contact_id
LEFT JOIN option_value t ON t.option_group_id = 101 AND t.value = CAST(m.membership_type_id AS VARCHAR)
WHERE m.segment IS NOT NULL AND pe.email IS NOT NULL
  AND NOT (m.membership_type_id IN (1,2,3,5) AND EXISTS (
      SELECT 1 FROM membership r WHERE r.contact_id = m.contact_id AND r.membership_type_id IN (1,2,3,5,6)
        AND r.status_id NOT IN (5,6,7) AND r.end_date > m.end_date))
