WITH RECURSIVE live AS (SELECT * FROM contact WHERE NOT is_deleted),
keys AS (
  SELECT DISTINCT c.id, c.contact_type || '|' || lower(trim(e.email)) AS k FROM live c JOIN email e ON e.contact_id = c.id WHERE contains(e.email, '@')
  UNION
  SELECT DISTINCT c.id, c.contact_type || '|' || lower(trim(display_name)) || '|' || TRY_CAST(regexp_extract(trim(postal_code), '^[0-9]+') AS BIGINT)
  FROM live c JOIN address a ON a.contact_id = c.id AND a.is_primary
  WHERE trim(display_name) <> '' AND TRY_CAST(regexp_extract(trim(postal_code), '^[0-9]+') AS BIGINT) IS NOT NULL),
pairs AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b ON a.k = b.k),
reach(id, other) AS (SELECT id, id FROM live UNION SELECT r.id, p.b FROM reach r JOIN pairs p ON p.a = r.other),
groups AS (SELECT id, min(other) AS keep_id, count(*) AS members FROM reach GROUP BY id HAVING count(*) > 1)
SELECT id AS contact_id, keep_id, members, CASE WHEN id <> keep_id THEN keep_id || ':' || id END AS pair FROM groups
