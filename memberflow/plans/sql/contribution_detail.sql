WITH pay AS (SELECT DISTINCT id, contact_id, contribution_type_id, total_amount, region, chapter FROM contribution)
SELECT p.id AS contribution_id, p.contact_id, ov.label AS type_label,
  coalesce(trim(string_split(ov.label, ':')[2]), ov.label) AS short_label, p.total_amount,
  cp.product_id, pr.name AS product_name, cp.product_option, pr.sku, p.region, p.chapter
FROM pay p LEFT JOIN contribution_product cp ON cp.contribution_id = p.id
LEFT JOIN product pr ON pr.id = cp.product_id
LEFT JOIN option_value ov ON ov.option_group_id = 102 AND ov.value = CAST(p.contribution_type_id AS VARCHAR)
