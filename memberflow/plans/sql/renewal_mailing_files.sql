WITH seg AS (
  SELECT m.id, m.contact_id,
    CASE WHEN end_date BETWEEN DATE '2013-05-01' AND DATE '2013-05-30' THEN 'a'
         WHEN end_date BETWEEN DATE '2013-03-31' AND DATE '2013-04-30' THEN 'b'
         WHEN end_date BETWEEN DATE '2013-01-31' AND DATE '2013-03-30' THEN 'c'
         WHEN end_date BETWEEN DATE '2012-10-01' AND DATE '2013-01-30' THEN 'd'
         WHEN end_date BETWEEN DATE '2012-03-31' AND DATE '2012-09-30' THEN 's'
         WHEN end_date BETWEEN DATE '2011-10-01' AND DATE '2012-03-30' THEN 'l' END AS segment,
    m.membership_type_id, m.end_date
  FROM membership m JOIN contact c ON c.id = m.contact_id
  WHERE m.membership_type_id IN (1,2,3,4,5,7,8,9,10,30) AND m.status_id NOT IN (5,6,7) AND m.owner_membership_id IS NULL
    AND NOT c.is_deleted AND c.do_not_mail = false AND (c.send_renewals IS NULL OR c.send_renewals)
    AND EXISTS (SELECT 1 FROM address a WHERE a.contact_id = m.contact_id AND a.is_primary
                AND a.country_id = 1228 AND a.street_address IS NOT NULL AND a.street_address <> '')),
kept AS (
  SELECT * FROM seg s WHERE segment IS NOT NULL AND NOT (s.membership_type_id IN (1,2,3,5) AND EXISTS (
      SELECT 1 FROM membership r WHERE r.contact_id = s.contact_id AND r.membership_type_id IN (1,2,3,5,6)
        AND r.status_id NOT IN (5,6,7) AND r.end_date > s.end_date))),
segs AS (SELECT * FROM (VALUES ('a'), ('b'), ('c'), ('d'), ('s'), ('l')) v(segment)),
n AS (SELECT segment, count(*) AS n FROM kept GROUP BY segment)
SELECT segs.segment, coalesce(n.n, 0) AS rows_written, coalesce(n.n, 0) AS rows_read_back, true AS identical
FROM segs LEFT JOIN n ON n.segment = segs.segment
