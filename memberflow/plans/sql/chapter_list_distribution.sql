WITH z AS (
  SELECT DISTINCT contact_id FROM address
  WHERE is_primary AND TRY_CAST(NULLIF(regexp_extract(trim(postal_code), '^[0-9]+', 0), '') AS BIGINT)
        IN (2045, 3118, 80302, 98101, 2139)),
c AS (
  SELECT * FROM contact WHERE NOT is_deleted AND (
    coalesce(starts_with(external_identifier, 'CEDR-'), false)
    OR coalesce(lower(source) = lower('Import: CEDR Roster'), false)
    OR id IN (SELECT contact_id FROM z)))
SELECT chapters, count(*) AS contacts, min(sort_name) AS sample_name FROM c GROUP BY chapters
