WITH g AS (
  SELECT DISTINCT c.organization_name AS name FROM contact c
  WHERE NOT c.is_deleted AND c.contact_sub_type = 'Patrol Group'
    AND EXISTS (SELECT 1 FROM membership m WHERE m.contact_id = c.id AND m.membership_type_id = 9)),
last AS (SELECT membership_id, max(contribution_id) AS cid FROM membership_payment GROUP BY 1),
pay AS (SELECT DISTINCT id, chapter FROM contribution)
SELECT m.id AS membership_id, m.contact_id, 'NATIONAL' AS region,
  CASE WHEN p.chapter IN (SELECT name FROM g) THEN p.chapter ELSE 'No Group' END AS patrol_group
FROM membership m LEFT JOIN last ON last.membership_id = m.id LEFT JOIN pay p ON p.id = last.cid
WHERE m.membership_type_id IN (2,3)
