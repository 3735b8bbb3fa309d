WITH a AS (
  SELECT id, contact_id, postal_code,
         TRY_CAST(NULLIF(regexp_extract(trim(postal_code), '^[0-9]+', 0), '') AS BIGINT) AS zip_number
  FROM address WHERE is_primary)
SELECT id AS address_id, contact_id, postal_code, zip_number FROM a
WHERE zip_number IN (2045, 3118, 80302, 98101, 2139)
