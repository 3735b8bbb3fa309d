WITH pay AS (SELECT DISTINCT id, contact_id FROM contribution),
b AS (SELECT contribution_id, max(membership_id) AS membership_id FROM membership_payment GROUP BY 1)
SELECT p.id AS contribution_id, b.membership_id,
  CASE WHEN m.contact_id = p.contact_id THEN ov.label END AS membership_name,
  CASE WHEN m.contact_id = p.contact_id THEN m.end_date END AS end_date
FROM pay p JOIN b ON b.contribution_id = p.id
LEFT JOIN membership m ON m.id = b.membership_id
LEFT JOIN option_value ov ON ov.option_group_id = 101 AND ov.value = CAST(m.membership_type_id AS VARCHAR)
