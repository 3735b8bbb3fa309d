SELECT msg_title, max(id) AS template_id, arg_max(msg_html, id) AS msg_html
FROM msg_template WHERE starts_with(msg_title, 'Fulfillment: ') GROUP BY msg_title
