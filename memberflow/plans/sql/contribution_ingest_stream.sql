SELECT DISTINCT id, contact_id, contribution_type_id, contribution_status_id, total_amount, receive_date,
  thankyou_date, source, region, chapter
FROM contribution
