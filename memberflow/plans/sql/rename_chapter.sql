SELECT 'option_value' AS table_name, id AS row_id, 'Dune Ridge Riders (DRR)' AS chapter, NULL::VARCHAR[] AS chapters,
  'renamed' AS change
FROM option_value WHERE option_group_id = 45 AND label = 'Dune Ridge (DUNR)'
UNION ALL
SELECT 'contact', id, NULL, list_filter(r, lambda x, i: list_position(r, x) = i), 'renamed'
FROM (SELECT id, list_transform(chapters, lambda x: CASE WHEN x = 'Dune Ridge (DUNR)' THEN 'Dune Ridge Riders (DRR)' ELSE x END) AS r
      FROM contact WHERE list_contains(chapters, 'Dune Ridge (DUNR)'))
UNION ALL
SELECT DISTINCT 'contribution', id, 'Dune Ridge Riders (DRR)', NULL, 'renamed' FROM contribution WHERE chapter = 'Dune Ridge (DUNR)'
UNION ALL
SELECT 'option_value', id, label, NULL, 'mention_only' FROM option_value
WHERE option_group_id = 45 AND label <> 'Dune Ridge (DUNR)' AND contains(lower(label), lower('Dune Ridge (DUNR)'))
UNION ALL
SELECT 'contact', id, NULL, chapters, 'mention_only' FROM contact
WHERE NOT list_contains(chapters, 'Dune Ridge (DUNR)')
  AND len(list_filter(chapters, lambda x: contains(lower(x), lower('Dune Ridge (DUNR)')))) > 0
UNION ALL
SELECT DISTINCT 'contribution', id, chapter, NULL, 'mention_only' FROM contribution
WHERE chapter <> 'Dune Ridge (DUNR)' AND contains(lower(chapter), lower('Dune Ridge (DUNR)'))
UNION ALL
SELECT 'node', nid, 'Dune Ridge Riders (DRR)', NULL, 'renamed' FROM node WHERE contains(body, 'Dune Ridge (DUNR)')
UNION ALL
SELECT 'mailing_group', id, replace(replace(title, 'Dune Ridge', 'DRR'), 'DUNR', 'DRR'), NULL, 'renamed'
FROM mailing_group WHERE title LIKE 'Dune Ridge%' OR title LIKE 'DUNR%'
