WITH ch AS (SELECT CASE WHEN nick_name IS NULL OR nick_name = '' THEN organization_name
                        ELSE organization_name || ' (' || nick_name || ')' END AS l, upper(region) AS rg
            FROM contact WHERE id = 203),
members AS (
  SELECT id FROM contact WHERE NOT is_deleted AND (
    list_contains(chapters, (SELECT l FROM ch))
    OR id IN (SELECT contact_id FROM contribution WHERE chapter = (SELECT l FROM ch)))),
booked AS (SELECT TRY_CAST(regexp_extract(source, '^(Refunded|Reassigned): ([0-9]+)', 2) AS BIGINT) AS id
           FROM contribution WHERE regexp_matches(source, '^(Refunded|Reassigned): [0-9]+')),
r AS (
  SELECT DISTINCT id, contact_id, contribution_type_id, contribution_status_id, total_amount, region, chapter
  FROM contribution
  WHERE contribution_type_id = 28 AND contribution_status_id = 1 AND total_amount IS NOT NULL AND total_amount <> 0
    AND contribution_page_id IS NULL AND receive_date >= TIMESTAMP '2011-04-01 00:00:00'
    AND (chapter IS NULL OR chapter IN ('At Large', 'Unassigned'))
    AND NOT coalesce(regexp_matches(source, '^(Refunded|Reassigned): '), false)
    AND id NOT IN (SELECT id FROM booked WHERE id IS NOT NULL)
    AND contact_id IN (SELECT id FROM members)),
top AS (SELECT max(id) AS t FROM contribution)
SELECT (SELECT t FROM top) + r.id * 2 + 1 AS id, r.id AS reversal_of, 'refund' AS leg, contact_id, contribution_type_id,
  contribution_status_id, (-total_amount)::DECIMAL(20,2) AS total_amount, TIMESTAMP '2013-04-01 00:00:00' AS receive_date,
  'Refunded: ' || r.id AS source, 'Cash' AS payment_instrument, NULL::VARCHAR AS trxn_id, NULL::VARCHAR AS invoice_id,
  region, chapter
FROM r
UNION ALL
SELECT (SELECT t FROM top) + r.id * 2 + 2, r.id, 'rebook', contact_id, contribution_type_id, contribution_status_id,
  total_amount::DECIMAL(20,2), TIMESTAMP '2013-04-01 00:00:00', 'Reassigned: ' || r.id, 'Cash', NULL, NULL,
  (SELECT rg FROM ch), (SELECT l FROM ch)
FROM r
