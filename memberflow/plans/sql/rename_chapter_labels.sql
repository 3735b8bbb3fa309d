SELECT 'option_value' AS table_name, id AS row_id, 'Dune Ridge Riders (DRR)' AS chapter, NULL::VARCHAR[] AS chapters
FROM option_value WHERE option_group_id = 45 AND label = 'Dune Ridge (DUNR)'
UNION ALL
SELECT 'contact', id, NULL,
  list_filter(r, lambda x, i: list_position(r, x) = i)
FROM (SELECT id, list_transform(chapters, lambda x: CASE WHEN x = 'Dune Ridge (DUNR)' THEN 'Dune Ridge Riders (DRR)' ELSE x END) AS r
      FROM contact WHERE list_contains(chapters, 'Dune Ridge (DUNR)'))
UNION ALL
SELECT DISTINCT 'contribution', id, 'Dune Ridge Riders (DRR)', NULL FROM contribution WHERE chapter = 'Dune Ridge (DUNR)'
