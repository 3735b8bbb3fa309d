SELECT region,
  CASE WHEN upper(region) IN ('NORTHEAST', 'SOUTHEAST', 'MIDWEST', 'CASCADIA') THEN upper(region)
       WHEN upper(region) = 'MID_ATLANTIC' THEN 'MID-ATLANTIC' ELSE 'NATIONAL' END AS normalized,
  count(DISTINCT id) AS payments
FROM contribution GROUP BY region
