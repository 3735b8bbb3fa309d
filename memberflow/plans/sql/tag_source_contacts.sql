WITH c AS (SELECT * FROM contact WHERE NOT is_deleted AND lower(source) = lower('Import: CEDR Roster')),
k AS (
  SELECT id, region, chapters,
    CASE WHEN coalesce(list_contains(chapters, 'Cedar Riders (CEDR)'), false) THEN 'unchanged'
         WHEN chapters IS NULL OR len(chapters) = 0 OR chapters = ['At Large'] OR chapters = ['Unassigned'] OR chapters = ['']
           THEN 'replaced'
         ELSE 'appended' END AS action
  FROM c)
SELECT id AS contact_id,
  CASE WHEN action = 'unchanged' THEN region ELSE 'SOUTHEAST' END AS region,
  CASE action WHEN 'unchanged' THEN chapters WHEN 'replaced' THEN ['Cedar Riders (CEDR)']
       ELSE list_append(chapters, 'Cedar Riders (CEDR)') END AS chapters,
  action
FROM k
