-- What each donation thank-you letter prints besides its body.
WITH pay AS (
  SELECT DISTINCT ON (id) * FROM contribution
  WHERE contribution_status_id = 1 AND thankyou_date IS NULL AND total_amount > 0 AND receive_date >= TIMESTAMP '2010-01-01'),
gift AS (
  SELECT p.*, coalesce((SELECT min(g.product_id) FROM contribution_product g WHERE g.contribution_id = p.id), 0) AS raw FROM pay p),
queue AS (
  SELECT CASE WHEN contribution_type_id IN (23, 24, 43) THEN 'c' ELSE 'a' END AS segment, *,
    CASE WHEN raw = 27 THEN 0 ELSE raw END AS gift
  FROM gift
  WHERE contribution_type_id IN (23, 24, 43, 3, 5, 6, 8, 11, 18, 19, 25, 27, 44) AND contact_id IN (
    SELECT contact_id FROM address WHERE is_primary AND country_id <> 1039)),
own AS (SELECT contact_id, arg_min(a, a.id) AS a FROM address a WHERE is_primary GROUP BY contact_id),
lent AS (
  SELECT e.employer_id AS contact_id, arg_max(o.a, e.id) AS a FROM contact e JOIN own o ON o.contact_id = e.id
  WHERE o.a.state_province IS NOT NULL GROUP BY 1),
person AS (
  SELECT r.contact_id_b AS org, arg_min(struct_pack(fn := p.first_name, ln := p.last_name, kind := r.relationship_type_id, pid := r.contact_id_a),
    (CASE r.relationship_type_id WHEN 17 THEN 0 ELSE 1 END, r.contact_id_a)) AS p
  FROM relationship r LEFT JOIN contact p ON p.id = r.contact_id_a
  WHERE r.is_active AND (r.end_date IS NULL OR r.end_date >= DATE '2013-03-31')
    AND (r.relationship_type_id = 17 OR r.relationship_type_id = 4 AND NOT p.is_deleted) GROUP BY 1),
mail AS (SELECT contact_id, arg_min(struct_pack(e := email), id) AS m FROM email WHERE is_primary GROUP BY 1),
who AS (
  SELECT c.id, c.contact_type = 'Organization' AS org, c.display_name, c.first_name, person.p,
    CASE WHEN coalesce(own.a.street_address, '') = '' AND lent.a IS NOT NULL THEN lent.a ELSE own.a END AS a,
    CASE WHEN person.p.kind = 4 THEN staff.m.e END AS staff_mail, mail.m.e AS own_mail
  FROM contact c LEFT JOIN own ON own.contact_id = c.id LEFT JOIN lent ON lent.contact_id = c.id
  LEFT JOIN person ON person.org = c.id LEFT JOIN mail ON mail.contact_id = c.id
  LEFT JOIN mail staff ON staff.contact_id = person.p.pid)
SELECT q.segment, q.id AS contribution_id, q.contact_id,
  array_to_string(list_filter([w.display_name, w.a.street_address, w.a.supplemental_address_1,
    concat(w.a.city, ', ', w.a.state_province, ' ', w.a.postal_code, CASE WHEN w.a.postal_code_suffix <> '' THEN '-' || w.a.postal_code_suffix END),
    country.label], lambda x: x <> ''), chr(10)) AS address_block,
  CASE WHEN NOT w.org THEN w.first_name WHEN w.p IS NULL THEN 'Friend of the Trails' ELSE w.p.fn END AS greeting_name,
  CASE WHEN w.org AND w.p IS NULL THEN 'Friend of the Trails'
       WHEN w.org AND (w.p.fn IS NOT NULL OR w.p.ln IS NOT NULL) THEN concat_ws(' ', w.p.fn, w.p.ln) END AS contact_person,
  coalesce(CASE WHEN w.org THEN nullif(w.staff_mail, '') END, w.own_mail) AS email,
  CASE WHEN contains(kind.label, ':') THEN trim(split_part(kind.label, ':', 2)) ELSE kind.label END AS fund,
  q.total_amount, strftime(q.receive_date, '%m/%d/%Y') AS paid_on, goods.name AS gift_name,
  CASE WHEN q.gift <> 0 THEN (SELECT min(product_option) FROM contribution_product g WHERE g.contribution_id = q.id AND g.product_id = q.gift) END
    AS product_option, goods.sku
FROM queue q JOIN who w ON w.id = q.contact_id
LEFT JOIN option_value country ON country.option_group_id = 103 AND country.value = w.a.country_id::VARCHAR
LEFT JOIN option_value kind ON kind.option_group_id = 102 AND kind.value = q.contribution_type_id::VARCHAR
LEFT JOIN product goods ON goods.id = q.gift AND q.gift <> 0
WHERE NOT (q.segment = 'a' AND q.total_amount < 250 AND coalesce(q.contribution_page_id, 0) > 0 AND q.gift = 0)
