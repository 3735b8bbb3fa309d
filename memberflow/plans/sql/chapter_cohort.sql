WITH z AS (
  SELECT DISTINCT contact_id FROM address
  WHERE is_primary AND TRY_CAST(NULLIF(regexp_extract(trim(postal_code), '^[0-9]+', 0), '') AS BIGINT)
        IN (2045, 3118, 80302, 98101, 2139)),
c AS (
  SELECT id AS contact_id,
    coalesce(starts_with(external_identifier, 'CEDR-'), false) AS by_prefix,
    coalesce(lower(source) = lower('Import: CEDR Roster'), false) AS by_source,
    id IN (SELECT contact_id FROM z) AS by_zip
  FROM contact WHERE NOT is_deleted)
SELECT * FROM c WHERE by_prefix OR by_source OR by_zip
