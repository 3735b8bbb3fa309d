WITH RECURSIVE p AS (
  SELECT seq, TRY_CAST(trim(split_part(pair, ':', 1)) AS BIGINT) AS keep_id, TRY_CAST(trim(substr(pair, instr(pair, ':') + 1)) AS BIGINT) AS drop_id
  FROM merge_request WHERE regexp_full_match(pair, ' *[0-9]+ *: *[0-9]+ *')),
v AS (
  SELECT p.* FROM p JOIN contact k ON k.id = p.keep_id JOIN contact d ON d.id = p.drop_id
  WHERE p.keep_id <> p.drop_id AND k.contact_type IS NOT DISTINCT FROM d.contact_type),
chain(contact_id, owner, seq) AS (
  SELECT DISTINCT drop_id, drop_id, -9223372036854775807::BIGINT FROM v
  UNION ALL
  SELECT c.contact_id, v.keep_id, v.seq FROM chain c JOIN v ON v.drop_id = c.owner
  WHERE v.seq = (SELECT min(v2.seq) FROM v v2 WHERE v2.drop_id = c.owner AND v2.seq > c.seq)),
owners AS (SELECT contact_id, arg_max(owner, seq) AS owner FROM chain GROUP BY contact_id),
m AS (SELECT m.*, coalesce(o.owner, m.contact_id) AS owner FROM membership m LEFT JOIN owners o ON o.contact_id = m.contact_id),
g AS (
  SELECT *, count(*) OVER grp AS n, max((contact_id <> owner)::INT) OVER grp AS foreign_rows,
    first_value(id) OVER (PARTITION BY owner, membership_type_id ORDER BY (contact_id = owner) DESC, end_date DESC NULLS LAST, id DESC) AS survivor,
    min(join_date) OVER grp AS j, min(start_date) OVER grp AS s, max(end_date) OVER grp AS e
  FROM m WINDOW grp AS (PARTITION BY owner, membership_type_id)),
r AS (SELECT *, CASE WHEN contact_id = owner THEN id ELSE survivor END AS payments_to FROM g WHERE foreign_rows = 1),
c AS (SELECT payments_to AS id, count(DISTINCT contribution_id) AS payments FROM r JOIN membership_payment b ON b.membership_id = r.id GROUP BY 1)
SELECT r.id AS membership_id, CASE WHEN r.id = survivor THEN owner ELSE contact_id END AS contact_id, membership_type_id, payments_to,
  CASE WHEN r.id = survivor AND n > 1 THEN j ELSE join_date END AS join_date,
  CASE WHEN r.id = survivor AND n > 1 THEN s ELSE start_date END AS start_date,
  CASE WHEN r.id = survivor AND n > 1 THEN e ELSE end_date END AS end_date,
  CASE WHEN NOT (r.id = survivor AND n > 1) THEN status_id END AS status_id, coalesce(payments, 0) AS payments
FROM r LEFT JOIN c ON c.id = r.id
