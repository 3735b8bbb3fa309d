WITH listed AS (
  SELECT id, lower(trim(label)) AS k, TRY_CAST(trim(value) AS BIGINT) AS code FROM option_value
  WHERE option_group_id = 105 AND regexp_full_match(trim(value), '[0-9]+')),
known AS (SELECT k, arg_min(code, id) AS code FROM listed GROUP BY k),
keys AS (SELECT id, nullif(lower(trim(source)), '') AS k FROM contact),
fresh AS (
  SELECT k, row_number() OVER (ORDER BY k) + coalesce((SELECT max(code) FROM listed), 0) AS code
  FROM (SELECT DISTINCT k FROM keys WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM known)))
SELECT keys.id AS contact_id, keys.k AS source_key, coalesce(known.code, fresh.code) AS source_code
FROM keys LEFT JOIN known ON known.k = keys.k LEFT JOIN fresh ON fresh.k = keys.k
