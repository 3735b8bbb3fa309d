SELECT m.id AS membership_id, m.end_date, o.id AS owner_id, o.end_date AS owner_end_date,
       o.contact_id AS owner_contact_id, o.source AS owner_source
FROM membership m JOIN membership o ON o.id = m.owner_membership_id
WHERE m.end_date IS NOT NULL AND o.end_date IS NOT NULL AND m.end_date <> o.end_date
