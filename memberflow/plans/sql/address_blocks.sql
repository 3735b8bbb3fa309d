WITH pa AS (
  SELECT contact_id, arg_min(struct_pack(id, street_address, supplemental_address_1, city, state_province,
         postal_code, postal_code_suffix, country_id), id) AS a
  FROM address WHERE is_primary GROUP BY contact_id),
parts AS (
  SELECT pa.contact_id, pa.a.id AS address_id, c.display_name AS l1, pa.a.street_address AS l2,
    pa.a.supplemental_address_1 AS l3,
    coalesce(pa.a.city, '') || ', ' || coalesce(pa.a.state_province, '') || ' ' || coalesce(pa.a.postal_code, '')
      || CASE WHEN pa.a.postal_code_suffix IS NOT NULL AND pa.a.postal_code_suffix <> '' THEN '-' || pa.a.postal_code_suffix ELSE '' END AS l4,
    ov.label AS l5
  FROM pa LEFT JOIN contact c ON c.id = pa.contact_id
  LEFT JOIN option_value ov ON ov.option_group_id = 103 AND ov.value = CAST(pa.a.country_id AS VARCHAR))
SELECT contact_id, address_id,
  array_to_string(list_filter([l1, l2, l3, l4, l5], lambda x: x IS NOT NULL AND x <> ''), chr(10)) AS block
FROM parts
