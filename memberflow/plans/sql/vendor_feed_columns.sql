-- Every gift of the donations and dues that the mail house thanks.
WITH pay AS (
  SELECT DISTINCT ON (id) * FROM contribution WHERE contribution_status_id = 1 AND thankyou_date IS NULL AND total_amount >= 0),
low AS (SELECT contribution_id, min(product_id) AS gift FROM contribution_product GROUP BY 1),
queue AS (
  SELECT 'donation' AS feed, pay.* FROM pay LEFT JOIN low ON low.contribution_id = pay.id
  WHERE contribution_type_id = 3 AND total_amount <= 250 AND receive_date >= TIMESTAMP '2010-01-01'
    AND contact_id IN (SELECT contact_id FROM address WHERE is_primary AND country_id <> 1039)
    AND NOT (coalesce(contribution_page_id, 0) > 0 AND coalesce(gift, 0) IN (0, 27))
  UNION ALL
  SELECT 'dues', pay.* FROM pay LEFT JOIN low ON low.contribution_id = pay.id
  WHERE contribution_type_id IN (2, 28, 31, 32) AND coalesce(gift, 0) IN (0, 3, 14)
    AND contact_id IN (SELECT contact_id FROM address WHERE is_primary AND country_id = 1228)),
own AS (SELECT contact_id, arg_min(a, a.id) AS a FROM address a WHERE is_primary GROUP BY contact_id),
lent AS (
  SELECT e.employer_id AS contact_id, arg_max(o.a, e.id) AS a FROM contact e JOIN own o ON o.contact_id = e.id
  WHERE o.a.state_province IS NOT NULL GROUP BY 1),
person AS (
  SELECT r.contact_id_b AS org, arg_min(struct_pack(fn := p.first_name, ln := p.last_name),
    (CASE r.relationship_type_id WHEN 17 THEN 0 ELSE 1 END, r.contact_id_a)) AS p
  FROM relationship r LEFT JOIN contact p ON p.id = r.contact_id_a
  WHERE r.is_active AND (r.end_date IS NULL OR r.end_date >= DATE '2013-03-31')
    AND (r.relationship_type_id = 17 OR r.relationship_type_id = 4 AND NOT p.is_deleted) GROUP BY 1),
who AS (
  SELECT c.*, person.p, CASE WHEN coalesce(own.a.street_address, '') = '' AND lent.a IS NOT NULL THEN lent.a ELSE own.a END AS a
  FROM contact c LEFT JOIN own ON own.contact_id = c.id LEFT JOIN lent ON lent.contact_id = c.id LEFT JOIN person ON person.org = c.id),
bridge AS (SELECT contribution_id, max(membership_id) AS mid FROM membership_payment GROUP BY 1)
SELECT q.feed, q.id AS contribution_id, q.contact_id, w.a.id AS address_id,
  CASE WHEN w.contact_type <> 'Organization' THEN w.first_name WHEN w.p IS NULL THEN 'Friend of the Trails' ELSE w.p.fn END AS first_name,
  CASE WHEN w.contact_type <> 'Organization' THEN w.last_name ELSE w.p.ln END AS last_name, w.organization_name,
  w.a.street_address, w.a.supplemental_address_1, w.a.city, w.a.state_province, w.a.postal_code, w.a.postal_code_suffix,
  country.label AS country,
  CASE WHEN q.feed = 'dues' THEN mtype.label
       ELSE (CASE WHEN contains(kind.label, ':') THEN trim(split_part(kind.label, ':', 2)) ELSE kind.label END) || ' Fund' END AS label,
  q.total_amount, CASE WHEN q.feed = 'donation' THEN q.source END AS source,
  CASE WHEN q.feed = 'dues' THEN strftime(m.end_date, '%m/%d/%Y') END AS end_date, goods.name AS product_name, g.product_option, q.receive_date,
  CASE WHEN q.feed = 'donation' THEN q.region
       WHEN upper(q.region) IN ('NORTHEAST', 'SOUTHEAST', 'MIDWEST', 'CASCADIA') THEN upper(q.region)
       WHEN upper(q.region) = 'MID_ATLANTIC' THEN 'MID-ATLANTIC' ELSE 'NATIONAL' END AS region,
  CASE WHEN q.feed = 'dues' AND coalesce(q.chapter, '') = '' THEN 'Unassigned' ELSE q.chapter END AS chapter
FROM queue q LEFT JOIN who w ON w.id = q.contact_id LEFT JOIN contribution_product g ON g.contribution_id = q.id
LEFT JOIN product goods ON goods.id = g.product_id LEFT JOIN bridge b ON b.contribution_id = q.id
LEFT JOIN membership m ON m.id = b.mid AND m.contact_id = q.contact_id
LEFT JOIN option_value mtype ON mtype.option_group_id = 101 AND mtype.value = m.membership_type_id::VARCHAR
LEFT JOIN option_value country ON country.option_group_id = 103 AND country.value = w.a.country_id::VARCHAR
LEFT JOIN option_value kind ON kind.option_group_id = 102 AND kind.value = q.contribution_type_id::VARCHAR
WHERE CASE WHEN q.feed = 'donation' THEN NOT (coalesce(q.contribution_page_id, 0) > 0 AND coalesce(g.product_id, 0) IN (0, 27))
           ELSE coalesce(g.product_id, 0) IN (0, 3, 14) END
