WITH ch AS (
  SELECT c.id,
    CASE WHEN c.nick_name IS NULL OR c.nick_name = '' THEN c.organization_name
         ELSE c.organization_name || ' (' || c.nick_name || ')' END AS label,
    upper(c.region) AS region
  FROM contact c
  WHERE NOT c.is_deleted AND c.revenue_sharing = true
    AND EXISTS (SELECT 1 FROM membership m WHERE m.contact_id = c.id AND m.membership_type_id = 11 AND m.status_id IN (1,2)))
SELECT label, min(id) AS chapter_id, arg_min(region, id) AS region FROM ch GROUP BY label
