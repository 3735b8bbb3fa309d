WITH lab AS (SELECT CASE WHEN nick_name IS NULL OR nick_name = '' THEN organization_name
                         ELSE organization_name || ' (' || nick_name || ')' END AS l FROM contact WHERE id = 203),
members AS (
  SELECT id FROM contact WHERE NOT is_deleted AND (
    list_contains(chapters, (SELECT l FROM lab))
    OR id IN (SELECT contact_id FROM contribution WHERE chapter = (SELECT l FROM lab)))),
booked AS (SELECT TRY_CAST(regexp_extract(source, '^(Refunded|Reassigned): ([0-9]+)', 2) AS BIGINT) AS id
           FROM contribution WHERE regexp_matches(source, '^(Refunded|Reassigned): [0-9]+'))
SELECT DISTINCT id AS contribution_id, contact_id, total_amount, receive_date, region, chapter
FROM contribution
WHERE contribution_type_id = 28 AND contribution_status_id = 1 AND total_amount IS NOT NULL AND total_amount <> 0
  AND contribution_page_id IS NULL AND receive_date >= TIMESTAMP '2011-04-01 00:00:00'
  AND (chapter IS NULL OR chapter IN ('At Large', 'Unassigned'))
  AND NOT coalesce(regexp_matches(source, '^(Refunded|Reassigned): '), false)
  AND id NOT IN (SELECT id FROM booked WHERE id IS NOT NULL)
  AND contact_id IN (SELECT id FROM members)
