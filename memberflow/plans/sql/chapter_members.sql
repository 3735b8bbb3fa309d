WITH live AS (SELECT * FROM contact WHERE NOT is_deleted),
t AS (SELECT id FROM live WHERE list_contains(chapters, 'Cedar Riders (CEDR)')),
cr AS (SELECT DISTINCT contact_id AS id FROM contribution WHERE chapter = 'Cedar Riders (CEDR)')
SELECT l.id AS contact_id, l.id IN (SELECT id FROM t) AS tagged, l.id IN (SELECT id FROM cr) AS credited
FROM live l WHERE l.id IN (SELECT id FROM t) OR l.id IN (SELECT id FROM cr)
