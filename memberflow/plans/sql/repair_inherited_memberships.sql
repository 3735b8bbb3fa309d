SELECT m.id AS membership_id, o.end_date AS end_date, 9 AS status_id
FROM membership m JOIN membership o ON o.id = m.owner_membership_id
WHERE m.end_date IS NOT NULL AND o.end_date IS NOT NULL AND m.end_date <> o.end_date
