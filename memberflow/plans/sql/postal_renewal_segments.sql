-- Memberships due a postal renewal notice on 2013-03-31, with their expiry segment.
WITH m AS (
  SELECT id, contact_id, membership_type_id, end_date,
    CASE WHEN end_date BETWEEN DATE '2013-05-01' AND DATE '2013-05-30' THEN 'a'
         WHEN end_date BETWEEN DATE '2013-03-31' AND DATE '2013-04-30' THEN 'b'
         WHEN end_date BETWEEN DATE '2013-01-31' AND DATE '2013-03-30' THEN 'c'
         WHEN end_date BETWEEN DATE '2012-10-01' AND DATE '2013-01-30' THEN 'd'
         WHEN end_date BETWEEN DATE '2012-03-31' AND DATE '2012-09-30' THEN 's'
         WHEN end_date BETWEEN DATE '2011-10-01' AND DATE '2012-03-30' THEN 'l' END AS segment
  FROM membership
  WHERE membership_type_id IN (1,2,3,4,5,7,8,9,10,30) AND status_id NOT IN (5,6,7)
    AND owner_membership_id IS NULL
)
SELECT m.id AS membership_id, m.contact_id, m.membership_type_id, m.end_date, m.segment
FROM m JOIN contact c ON c.id = m.contact_id
WHERE m.segment IS NOT NULL AND NOT c.is_deleted AND c.do_not_mail = false
  AND (c.send_renewals IS NULL OR c.send_renewals)
  AND EXISTS (SELECT 1 FROM address a WHERE a.contact_id = m.contact_id AND a.is_primary
              AND a.country_id = 1228 AND a.street_address IS NOT NULL AND a.street_address <> '')
  AND NOT (m.membership_type_id IN (1,2,3,5) AND EXISTS (
      SELECT 1 FROM membership r WHERE r.contact_id = m.contact_id AND r.membership_type_id IN (1,2,3,5,6)
        AND r.status_id NOT IN (5,6,7) AND r.end_date > m.end_date))
