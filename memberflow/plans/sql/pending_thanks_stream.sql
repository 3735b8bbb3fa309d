SELECT DISTINCT id AS contribution_id, contact_id, contribution_type_id, total_amount, receive_date
FROM contribution WHERE contribution_status_id = 1 AND thankyou_date IS NULL
