WITH dup AS (
  SELECT max(m.id) AS id FROM membership m JOIN contact c ON c.id = m.contact_id
  WHERE starts_with(c.external_identifier, 'CEDR-') AND m.owner_membership_id IS NULL AND m.membership_type_id IN (1,5)
  GROUP BY m.contact_id HAVING count(*) >= 2),
m2 AS (
  SELECT m.id, m.contact_id, CASE WHEN m.id IN (SELECT id FROM dup) THEN 12 ELSE m.membership_type_id END AS membership_type_id,
         m.owner_membership_id, m.join_date, m.start_date, m.end_date FROM membership m),
own AS (
  SELECT m2.* FROM m2 JOIN contact c ON c.id = m2.contact_id
  WHERE starts_with(c.external_identifier, 'CEDR-') AND m2.owner_membership_id IS NULL AND m2.membership_type_id IN (1,5,12))
SELECT min(id) AS membership_id, contact_id, min(join_date) AS join_date, min(start_date) AS start_date,
       max(end_date) AS end_date, 1 AS status_id, false AS is_override
FROM own GROUP BY contact_id HAVING count(*) >= 2
