SELECT contact_id, membership_type_id, count(*) AS memberships, min(join_date) AS first_join,
       min(start_date) AS first_start, max(end_date) AS last_end, min(id) AS min_id
FROM membership GROUP BY contact_id, membership_type_id
