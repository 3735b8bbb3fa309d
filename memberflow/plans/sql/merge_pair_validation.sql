WITH p AS (
  SELECT seq,
    CASE WHEN instr(pair, ':') > 0 THEN trim(substr(pair, 1, instr(pair, ':') - 1)) END AS l,
    CASE WHEN instr(pair, ':') > 0 THEN trim(substr(pair, instr(pair, ':') + 1)) END AS r
  FROM merge_request),
q AS (
  SELECT seq, l, r,
    CASE WHEN regexp_full_match(l, '[0-9]+') THEN TRY_CAST(l AS BIGINT) END AS keep_id,
    CASE WHEN regexp_full_match(r, '[0-9]+') THEN TRY_CAST(r AS BIGINT) END AS drop_id
  FROM p)
SELECT q.seq, q.keep_id, q.drop_id,
  CASE WHEN l IS NULL OR NOT regexp_full_match(l, '[0-9]+') OR NOT regexp_full_match(r, '[0-9]+') THEN 'malformed'
       WHEN keep_id = drop_id THEN 'same'
       WHEN k.id IS NULL OR d.id IS NULL THEN 'missing'
       WHEN k.contact_type IS DISTINCT FROM d.contact_type THEN 'type_mismatch'
       ELSE 'ok' END AS status
FROM q LEFT JOIN contact k ON k.id = q.keep_id LEFT JOIN contact d ON d.id = q.drop_id
