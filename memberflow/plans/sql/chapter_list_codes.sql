WITH names AS (SELECT label, arg_min(name, id) AS name FROM option_value WHERE option_group_id = 45 GROUP BY label),
c AS (SELECT id, chapters FROM contact WHERE chapters IS NOT NULL),
e AS (
  SELECT c.id, c.chapters, u.pos, n.name
  FROM c, unnest(c.chapters) WITH ORDINALITY AS u(label, pos)
  LEFT JOIN names n ON n.label = u.label),
g AS (SELECT id, list(name ORDER BY pos) AS codes FROM e GROUP BY id)
SELECT c.id AS contact_id, c.chapters, coalesce(g.codes, []::VARCHAR[]) AS codes,
  (len(c.chapters) - len(list_filter(coalesce(g.codes, []::VARCHAR[]), lambda x: x IS NOT NULL)))::INTEGER AS unknown
FROM c LEFT JOIN g ON g.id = c.id
