SELECT g.id AS group_id, g.title, count(DISTINCT c.id) AS contacts
FROM mailing_group g LEFT JOIN group_contact m ON m.group_id = g.id LEFT JOIN contact c ON c.id = m.contact_id AND NOT c.is_deleted
GROUP BY g.id, g.title
