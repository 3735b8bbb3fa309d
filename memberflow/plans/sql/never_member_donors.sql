SELECT contact_id, count(DISTINCT id) AS gifts, max(receive_date) AS last_receive_date
FROM contribution
WHERE receive_date >= TIMESTAMP '2011-10-01 00:00:00' AND contact_id NOT IN (SELECT contact_id FROM membership)
GROUP BY contact_id
