SELECT m.id AS membership_id, m.contact_id, m.end_date, min(r.id) AS rival_id,
       (SELECT max(x.end_date) FROM membership x WHERE x.contact_id = m.contact_id
          AND x.membership_type_id IN (1,2,3,5,6) AND x.status_id NOT IN (5,6,7)) AS rival_end_date
FROM membership m JOIN membership r ON r.contact_id = m.contact_id AND r.id <> m.id
WHERE m.membership_type_id IN (1,2,3,5) AND r.membership_type_id IN (1,2,3,5,6)
  AND r.status_id NOT IN (5,6,7) AND r.end_date > m.end_date
GROUP BY m.id, m.contact_id, m.end_date
