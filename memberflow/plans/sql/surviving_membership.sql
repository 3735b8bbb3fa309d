SELECT contact_id, membership_type_id,
       arg_max(id, (end_date IS NOT NULL, end_date, id)) AS membership_id,
       arg_max(end_date, (end_date IS NOT NULL, end_date, id)) AS end_date
FROM membership GROUP BY contact_id, membership_type_id
