SELECT id, contact_id, membership_type_id, status_id, end_date FROM membership
WHERE membership_type_id IN (1,2,3,4,5,7,8,9,10,30) AND status_id NOT IN (5,6,7) AND owner_membership_id IS NULL
