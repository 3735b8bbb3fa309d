WITH RECURSIVE p AS (
  SELECT seq,
    CASE WHEN instr(pair, ':') > 0 THEN trim(substr(pair, 1, instr(pair, ':') - 1)) END AS l,
    CASE WHEN instr(pair, ':') > 0 THEN trim(substr(pair, instr(pair, ':') + 1)) END AS r
  FROM merge_request),
q AS (
  SELECT seq, TRY_CAST(l AS BIGINT) AS keep_id, TRY_CAST(r AS BIGINT) AS drop_id FROM p
  WHERE regexp_full_match(l, '[0-9]+') AND regexp_full_match(r, '[0-9]+')),
v AS (
  SELECT q.seq, q.keep_id, q.drop_id FROM q JOIN contact k ON k.id = q.keep_id JOIN contact d ON d.id = q.drop_id
  WHERE q.keep_id <> q.drop_id AND k.contact_type IS NOT DISTINCT FROM d.contact_type),
chain(contact_id, owner, seq) AS (
  SELECT DISTINCT drop_id, drop_id, -9223372036854775807::BIGINT FROM v
  UNION ALL
  SELECT c.contact_id, v.keep_id, v.seq FROM chain c JOIN v ON v.drop_id = c.owner
  WHERE v.seq = (SELECT min(v2.seq) FROM v v2 WHERE v2.drop_id = c.owner AND v2.seq > c.seq))
SELECT contact_id, arg_max(owner, seq) AS final_contact_id FROM chain GROUP BY contact_id
HAVING arg_max(owner, seq) <> contact_id
