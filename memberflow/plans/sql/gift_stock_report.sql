SELECT count(*) AS quantity, p.name, coalesce(p.sku, '') AS sku, coalesce(cp.product_option, '') AS product_option,
  CASE WHEN cp.fulfilled_date IS NOT NULL THEN 'Yes' ELSE 'No' END AS fulfilled
FROM contribution_product cp JOIN product p ON p.id = cp.product_id
WHERE cp.contribution_id IN (SELECT id FROM contribution WHERE receive_date > TIMESTAMP '2013-03-03 00:00:00')
  AND p.name IS NOT NULL AND NOT starts_with(p.name, 'No Gift')
GROUP BY 2, 3, 4, 5
