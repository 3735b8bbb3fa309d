WITH refs AS (
  SELECT 'contact' AS table_name, 'employer_id' AS column_name, employer_id AS v, employer_id IN (SELECT id FROM contact) AS ok FROM contact
  UNION ALL SELECT 'address', 'contact_id', contact_id, contact_id IN (SELECT id FROM contact) FROM address
  UNION ALL SELECT 'email', 'contact_id', contact_id, contact_id IN (SELECT id FROM contact) FROM email
  UNION ALL SELECT 'relationship', 'contact_id_a', contact_id_a, contact_id_a IN (SELECT id FROM contact) FROM relationship
  UNION ALL SELECT 'relationship', 'contact_id_b', contact_id_b, contact_id_b IN (SELECT id FROM contact) FROM relationship
  UNION ALL SELECT 'membership', 'contact_id', contact_id, contact_id IN (SELECT id FROM contact) FROM membership
  UNION ALL SELECT 'contribution', 'contact_id', contact_id, contact_id IN (SELECT id FROM contact) FROM contribution
  UNION ALL SELECT 'group_contact', 'contact_id', contact_id, contact_id IN (SELECT id FROM contact) FROM group_contact
  UNION ALL SELECT 'membership', 'owner_membership_id', owner_membership_id, owner_membership_id IN (SELECT id FROM membership) FROM membership
  UNION ALL SELECT 'membership_payment', 'membership_id', membership_id, membership_id IN (SELECT id FROM membership) FROM membership_payment
  UNION ALL SELECT 'membership_payment', 'contribution_id', contribution_id, contribution_id IN (SELECT id FROM contribution) FROM membership_payment
  UNION ALL SELECT 'contribution_product', 'contribution_id', contribution_id, contribution_id IN (SELECT id FROM contribution) FROM contribution_product
  UNION ALL SELECT 'contribution_product', 'product_id', nullif(product_id, 0), product_id IN (SELECT id FROM product) FROM contribution_product
  UNION ALL SELECT 'group_contact', 'group_id', group_id, group_id IN (SELECT id FROM mailing_group) FROM group_contact)
SELECT table_name, column_name, count(v) AS filled, count(*) FILTER (v IS NOT NULL AND NOT ok) AS orphans,
  count(DISTINCT v) FILTER (v IS NOT NULL AND NOT ok) AS orphan_values
FROM refs GROUP BY ALL
