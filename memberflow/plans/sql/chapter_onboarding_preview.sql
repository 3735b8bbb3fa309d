WITH z AS (
  SELECT DISTINCT a.contact_id FROM address a JOIN contact c ON c.id = a.contact_id
  WHERE a.is_primary AND NOT c.is_deleted
    AND TRY_CAST(NULLIF(regexp_extract(trim(a.postal_code), '^[0-9]+', 0), '') AS BIGINT) IN (2045, 3118, 80302, 98101, 2139)),
m AS (SELECT * FROM membership WHERE membership_type_id IN (1,5) AND contact_id IN (SELECT contact_id FROM z))
SELECT
  (SELECT count(*) FROM contact WHERE starts_with(external_identifier, 'IROP-')) AS nick_in_use,
  (SELECT count(*) FROM contact WHERE lower(source) = lower('Import: IROP Roster')) AS source_in_use,
  (SELECT count(*) FROM option_value WHERE option_group_id = 45
     AND (lower(label) = lower('Iron Peak (IROP)') OR lower(value) = lower('Iron Peak (IROP)'))) AS option_in_use,
  (SELECT count(*) FROM z) AS contacts,
  (SELECT count(*) FROM m WHERE status_id IN (1,2,3)) AS active,
  (SELECT count(*) FROM m WHERE status_id = 4) AS expired
