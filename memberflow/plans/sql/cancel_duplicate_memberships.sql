SELECT max(m.id) AS membership_id, m.contact_id, 6 AS status_id, 12 AS membership_type_id, true AS is_override
FROM membership m JOIN contact c ON c.id = m.contact_id
WHERE starts_with(c.external_identifier, 'CEDR-') AND m.owner_membership_id IS NULL AND m.membership_type_id IN (1,5)
GROUP BY m.contact_id HAVING count(*) >= 2
