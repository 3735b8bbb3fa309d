WITH pe AS (
  SELECT contact_id, arg_min(email, id) AS email FROM email WHERE is_primary GROUP BY contact_id),
base AS (
  SELECT m.*, c.is_deleted FROM membership m JOIN contact c ON c.id = m.contact_id
  WHERE m.status_id NOT IN (5,6,7) AND m.owner_membership_id IS NULL AND m.is_test IS NOT TRUE
    AND NOT c.is_deleted AND NOT c.is_deceased AND NOT c.do_not_email
    AND (c.send_renewals IS NULL OR c.send_renewals)),
mem AS (
  SELECT 'membership' AS job,
    CASE WHEN end_date BETWEEN DATE '2013-01-31' AND DATE '2013-05-30' AND membership_type_id IN (1,2,3,4,5,7,8,9,10) THEN 'r'
         WHEN end_date BETWEEN DATE '2011-09-30' AND DATE '2012-09-29' AND membership_type_id IN (1,5) THEN 'l' END AS segment,
    b.contact_id
  FROM base b
  WHERE EXISTS (SELECT 1 FROM address a WHERE a.contact_id = b.contact_id AND a.is_primary
                AND a.country_id IS NOT NULL AND a.country_id <> 1039)
    AND NOT (b.membership_type_id IN (1,2,3,5) AND EXISTS (
      SELECT 1 FROM membership r WHERE r.contact_id = b.contact_id AND r.membership_type_id IN (1,2,3,5,6)
        AND r.status_id NOT IN (5,6,7) AND r.end_date > b.end_date))),
cert AS (
  SELECT 'certification' AS job,
    CASE WHEN end_date BETWEEN DATE '2013-03-31' AND DATE '2013-05-30' THEN 'r'
         WHEN end_date BETWEEN DATE '2013-01-31' AND DATE '2013-03-29' THEN 'l' END AS segment,
    contact_id
  FROM base WHERE membership_type_id IN (14,15,16)),
allrows AS (SELECT * FROM mem UNION ALL SELECT * FROM cert),
counted AS (
  SELECT job, segment, count(*) AS processed, count(*) FILTER (WHERE pe.email IS NULL) AS no_email
  FROM allrows a LEFT JOIN pe USING (contact_id) WHERE segment IS NOT NULL GROUP BY job, segment),
keys AS (SELECT * FROM (VALUES ('membership','r'),('membership','l'),('certification','r'),('certification','l')) k(job, segment))
SELECT k.job, k.segment, coalesce(c.processed, 0)::BIGINT AS processed, coalesce(c.no_email, 0)::BIGINT AS no_email,
       (coalesce(c.processed, 0) - coalesce(c.no_email, 0))::BIGINT AS sent
FROM keys k LEFT JOIN counted c USING (job, segment)
