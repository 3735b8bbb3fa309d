SELECT 'node' AS table_name, nid AS row_id, title, replace(teaser, 'Dune Ridge (DUNR)', 'Dune Ridge Riders (DRR)') AS teaser,
  replace(body, 'Dune Ridge (DUNR)', 'Dune Ridge Riders (DRR)') AS body
FROM node WHERE contains(body, 'Dune Ridge (DUNR)')
UNION ALL
SELECT 'mailing_group', id, replace(replace(title, 'Dune Ridge', 'DRR'), 'DUNR', 'DRR'), NULL, NULL
FROM mailing_group WHERE title LIKE 'Dune Ridge%' OR title LIKE 'DUNR%'
