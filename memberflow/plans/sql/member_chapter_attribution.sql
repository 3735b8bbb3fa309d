WITH ch AS (
  SELECT c.id,
    CASE WHEN c.nick_name IS NULL OR c.nick_name = '' THEN c.organization_name
         ELSE c.organization_name || ' (' || c.nick_name || ')' END AS label,
    upper(c.region) AS region
  FROM contact c
  WHERE NOT c.is_deleted AND c.revenue_sharing = true
    AND EXISTS (SELECT 1 FROM membership m WHERE m.contact_id = c.id AND m.membership_type_id = 11 AND m.status_id IN (1,2))),
d AS (SELECT label, arg_min(region, id) AS region FROM ch GROUP BY label),
last AS (SELECT membership_id, max(contribution_id) AS cid FROM membership_payment GROUP BY 1),
pay AS (SELECT DISTINCT id, region, chapter FROM contribution),
lst AS (SELECT id, list_filter(chapters, lambda x: x <> '') AS l, region FROM contact),
hits AS (
  SELECT lst.id, count(DISTINCT d.label) AS n, min(d.label) AS one_label, arg_min(d.region, d.label) AS one_region
  FROM lst, unnest(lst.l) AS u(el) JOIN d ON d.label = u.el GROUP BY lst.id),
m AS (
  SELECT m.id AS membership_id, m.contact_id, p.region AS pregion, p.chapter AS pchapter,
    pd.label IS NOT NULL AS p_in_dir, pd.region AS pd_region, lst.l, lst.region AS cregion,
    coalesce(h.n, 0) AS n, h.one_label, h.one_region
  FROM membership m
  LEFT JOIN last ON last.membership_id = m.id
  LEFT JOIN pay p ON p.id = last.cid
  LEFT JOIN d pd ON pd.label = p.chapter
  LEFT JOIN lst ON lst.id = m.contact_id
  LEFT JOIN hits h ON h.id = m.contact_id
  WHERE m.membership_type_id IN (1,5) AND m.owner_membership_id IS NULL)
SELECT membership_id, contact_id,
  CASE WHEN p_in_dir THEN pd_region
       WHEN upper(pregion) = 'CASCADIA' THEN 'CASCADIA'
       WHEN l IS NOT NULL AND n = 1 THEN one_region
       WHEN l IS NOT NULL AND upper(cregion) = 'CASCADIA' THEN 'CASCADIA'
       ELSE 'NATIONAL' END AS region,
  CASE WHEN p_in_dir THEN pchapter
       WHEN upper(pregion) = 'CASCADIA' THEN coalesce(pchapter, 'Unassigned')
       WHEN l IS NOT NULL AND n = 1 THEN one_label
       WHEN l IS NOT NULL AND upper(cregion) = 'CASCADIA' THEN CASE WHEN l = ['At Large'] THEN 'At Large' ELSE 'Unassigned' END
       WHEN l IS NOT NULL AND n > 1 THEN 'Multiple Chapters'
       ELSE 'Unassigned' END AS chapter,
  CASE WHEN p_in_dir OR upper(pregion) = 'CASCADIA' THEN 'contribution'
       WHEN l IS NOT NULL AND (n >= 1 OR upper(cregion) = 'CASCADIA') THEN 'contact'
       ELSE 'none' END AS chapter_from
FROM m
