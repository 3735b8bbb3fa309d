WITH seg AS (
  SELECT m.id AS membership_id, m.contact_id, m.membership_type_id, m.end_date,
    CASE WHEN end_date BETWEEN DATE '2013-05-01' AND DATE '2013-05-30' THEN 'a'
         WHEN end_date BETWEEN DATE '2013-03-31' AND DATE '2013-04-30' THEN 'b'
         WHEN end_date BETWEEN DATE '2013-01-31' AND DATE '2013-03-30' THEN 'c'
         WHEN end_date BETWEEN DATE '2012-10-01' AND DATE '2013-01-30' THEN 'd'
         WHEN end_date BETWEEN DATE '2012-03-31' AND DATE '2012-09-30' THEN 's'
         WHEN end_date BETWEEN DATE '2011-10-01' AND DATE '2012-03-30' THEN 'l' END AS segment
  FROM membership m JOIN contact c ON c.id = m.contact_id
  WHERE m.membership_type_id IN (1,2,3,4,5,7,8,9,10,30) AND m.status_id NOT IN (5,6,7) AND m.owner_membership_id IS NULL
    AND NOT c.is_deleted AND c.do_not_mail = false AND (c.send_renewals IS NULL OR c.send_renewals)),
kept AS (
  SELECT * FROM seg s WHERE segment IS NOT NULL AND NOT (s.membership_type_id IN (1,2,3,5) AND EXISTS (
      SELECT 1 FROM membership r WHERE r.contact_id = s.contact_id AND r.membership_type_id IN (1,2,3,5,6)
        AND r.status_id NOT IN (5,6,7) AND r.end_date > s.end_date))),
addr AS (
  SELECT contact_id, arg_min(struct_pack(id, street_address, supplemental_address_1, city, state_province, postal_code,
         postal_code_suffix), id) AS a
  FROM address WHERE is_primary AND country_id = 1228 AND street_address IS NOT NULL AND street_address <> ''
  GROUP BY contact_id),
pe AS (SELECT contact_id, arg_min(email, id) AS email FROM email WHERE is_primary GROUP BY contact_id),
rel AS (SELECT * FROM relationship WHERE is_active AND (end_date IS NULL OR end_date >= DATE '2013-03-31')),
p17 AS (SELECT contact_id_b AS org, min(contact_id_a) AS pid FROM rel WHERE relationship_type_id = 17 GROUP BY 1),
p4 AS (SELECT r.contact_id_b AS org, min(r.contact_id_a) AS pid FROM rel r JOIN contact p ON p.id = r.contact_id_a
       WHERE r.relationship_type_id = 4 AND NOT p.is_deleted GROUP BY 1),
orgc AS (
  SELECT o.id, CASE WHEN p17.pid IS NULL AND p4.pid IS NULL THEN 'Friend of the Trails' ELSE per.first_name END AS fn,
    per.last_name AS ln
  FROM contact o LEFT JOIN p17 ON p17.org = o.id LEFT JOIN p4 ON p4.org = o.id
  LEFT JOIN contact per ON per.id = coalesce(p17.pid, p4.pid) WHERE o.contact_type = 'Organization'),
who AS (
  SELECT c.id AS contact_id,
    CASE WHEN c.contact_type = 'Organization' THEN orgc.fn ELSE c.first_name END AS first_name,
    CASE WHEN c.contact_type = 'Organization' THEN orgc.ln ELSE c.last_name END AS last_name,
    CASE WHEN c.contact_type = 'Organization' THEN c.display_name ELSE e.organization_name END AS organization_name
  FROM contact c LEFT JOIN orgc ON orgc.id = c.id LEFT JOIN contact e ON e.id = c.employer_id),
last AS (SELECT membership_id, max(contribution_id) AS cid FROM membership_payment GROUP BY 1),
pay AS (SELECT DISTINCT id, amount_level, region, chapter, receive_date, total_amount FROM contribution),
links AS (
  SELECT DISTINCT m.contact_id, m.membership_type_id, b.contribution_id
  FROM membership m JOIN membership_payment b ON b.membership_id = m.id),
ranked AS (
  SELECT l.contact_id, l.membership_type_id, p.id, p.total_amount,
    row_number() OVER (PARTITION BY l.contact_id, l.membership_type_id ORDER BY p.receive_date DESC NULLS LAST, p.id DESC) AS rn
  FROM links l JOIN pay p ON p.id = l.contribution_id),
amt AS (
  SELECT q.contact_id, q.membership_type_id,
    CASE WHEN r.id IS NOT NULL THEN coalesce(r.total_amount, 0.00)
         WHEN EXISTS (SELECT 1 FROM links l WHERE l.contact_id = q.contact_id AND l.membership_type_id = q.membership_type_id)
           THEN 0.00 END::DECIMAL(20,2) AS total_amount
  FROM (SELECT DISTINCT contact_id, membership_type_id FROM membership) q
  LEFT JOIN ranked r ON r.contact_id = q.contact_id AND r.membership_type_id = q.membership_type_id AND r.rn = 1),
ch AS (
  SELECT c.id, CASE WHEN c.nick_name IS NULL OR c.nick_name = '' THEN c.organization_name
                    ELSE c.organization_name || ' (' || c.nick_name || ')' END AS label, upper(c.region) AS region
  FROM contact c WHERE NOT c.is_deleted AND c.revenue_sharing = true
    AND EXISTS (SELECT 1 FROM membership m WHERE m.contact_id = c.id AND m.membership_type_id = 11 AND m.status_id IN (1,2))),
d AS (SELECT label, arg_min(region, id) AS region FROM ch GROUP BY label),
lst AS (SELECT id, list_filter(chapters, lambda x: x <> '') AS l, region FROM contact),
hits AS (
  SELECT lst.id, count(DISTINCT d.label) AS n, min(d.label) AS one_label, arg_min(d.region, d.label) AS one_region
  FROM lst, unnest(lst.l) AS u(el) JOIN d ON d.label = u.el GROUP BY lst.id),
grp AS (
  SELECT DISTINCT c.organization_name AS name FROM contact c
  WHERE NOT c.is_deleted AND c.contact_sub_type = 'Patrol Group'
    AND EXISTS (SELECT 1 FROM membership m WHERE m.contact_id = c.id AND m.membership_type_id = 9)),
x AS (
  SELECT k.*, p.amount_level, p.region AS pregion, p.chapter AS pchapter, pd.label IS NOT NULL AS p_in_dir,
    pd.region AS pd_region, lst.l, lst.region AS cregion, coalesce(h.n, 0) AS n, h.one_label, h.one_region
  FROM kept k LEFT JOIN last ON last.membership_id = k.membership_id LEFT JOIN pay p ON p.id = last.cid
  LEFT JOIN d pd ON pd.label = p.chapter LEFT JOIN lst ON lst.id = k.contact_id LEFT JOIN hits h ON h.id = k.contact_id)
SELECT x.segment, x.membership_id, x.amount_level, x.end_date, x.contact_id, who.first_name, who.last_name,
  who.organization_name, addr.a.street_address, addr.a.supplemental_address_1, addr.a.city, addr.a.state_province,
  addr.a.postal_code, addr.a.postal_code_suffix, t.label AS membership_name, amt.total_amount,
  CASE WHEN x.membership_type_id IN (1,5) THEN
         CASE WHEN p_in_dir THEN pd_region WHEN upper(pregion) = 'CASCADIA' THEN 'CASCADIA'
              WHEN l IS NOT NULL AND n = 1 THEN one_region WHEN l IS NOT NULL AND upper(cregion) = 'CASCADIA' THEN 'CASCADIA'
              ELSE 'NATIONAL' END
       ELSE 'NATIONAL' END AS region,
  CASE WHEN x.membership_type_id IN (1,5) THEN
         CASE WHEN p_in_dir THEN pchapter WHEN upper(pregion) = 'CASCADIA' THEN coalesce(pchapter, 'Unassigned')
              WHEN l IS NOT NULL AND n = 1 THEN one_label
              WHEN l IS NOT NULL AND upper(cregion) = 'CASCADIA' THEN CASE WHEN l = ['At Large'] THEN 'At Large' ELSE 'Unassigned' END
              WHEN l IS NOT NULL AND n > 1 THEN 'Multiple Chapters' ELSE 'Unassigned' END
       WHEN x.membership_type_id IN (2,3) THEN CASE WHEN pchapter IN (SELECT name FROM grp) THEN pchapter ELSE 'No Group' END
       ELSE 'Unassigned' END AS chapter,
  pe.email,
  CASE WHEN x.membership_type_id IN (1,5) THEN
         CASE WHEN p_in_dir OR upper(pregion) = 'CASCADIA' THEN 'contribution'
              WHEN l IS NOT NULL AND (n >= 1 OR upper(cregion) = 'CASCADIA') THEN 'contact' ELSE 'none' END
       WHEN x.membership_type_id IN (2,3) THEN 'contribution' ELSE 'none' END AS chapter_from,
  addr.a.id AS address_id
FROM x JOIN addr ON addr.contact_id = x.contact_id LEFT JOIN who ON who.contact_id = x.contact_id
LEFT JOIN pe ON pe.contact_id = x.contact_id
LEFT JOIN option_value t ON t.option_group_id = 101 AND t.value = CAST(x.membership_type_id AS VARCHAR)
LEFT JOIN amt ON amt.contact_id = x.contact_id AND amt.membership_type_id = x.membership_type_id
