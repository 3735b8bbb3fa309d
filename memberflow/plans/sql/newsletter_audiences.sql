SELECT DISTINCT contact_id, 'a' AS audience FROM membership
WHERE end_date >= DATE '2013-03-31' AND status_id NOT IN (5,6,7) AND owner_membership_id IS NULL
UNION ALL
SELECT id, 'b' FROM contact WHERE comp_end_date >= TIMESTAMP '2013-03-31 00:00:00'
UNION ALL
SELECT DISTINCT contact_id, 'c' FROM membership
WHERE end_date BETWEEN DATE '2012-10-01' AND DATE '2013-03-30' AND status_id NOT IN (5,6,7) AND owner_membership_id IS NULL
UNION ALL
SELECT DISTINCT contact_id, 'd' FROM contribution
WHERE receive_date >= TIMESTAMP '2011-10-01 00:00:00' AND contact_id NOT IN (SELECT contact_id FROM membership)
