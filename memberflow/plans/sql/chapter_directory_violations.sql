WITH ch AS (
  SELECT c.id,
    CASE WHEN c.nick_name IS NULL OR c.nick_name = '' THEN c.organization_name
         ELSE c.organization_name || ' (' || c.nick_name || ')' END AS label,
    upper(c.region) AS region
  FROM contact c
  WHERE NOT c.is_deleted AND c.revenue_sharing = true
    AND EXISTS (SELECT 1 FROM membership m WHERE m.contact_id = c.id AND m.membership_type_id = 11 AND m.status_id IN (1,2))),
d AS (SELECT label, arg_min(region, id) AS region FROM ch GROUP BY label),
v AS (
  SELECT label,
    CASE WHEN NOT EXISTS (SELECT 1 FROM option_value o WHERE o.option_group_id = 45 AND o.label = d.label) THEN 'not_in_list'
         WHEN region IS NULL OR region = '' THEN 'no_region' END AS reason
  FROM d)
SELECT label, reason FROM v WHERE reason IS NOT NULL
UNION ALL
SELECT NULL::VARCHAR, 'empty_directory' WHERE NOT EXISTS (SELECT 1 FROM d)
