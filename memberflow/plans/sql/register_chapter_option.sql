SELECT id, label, value, 0 AS weight, is_active FROM option_value WHERE option_group_id = 45
UNION ALL
SELECT (SELECT max(id) FROM option_value) + 1, 'Iron Peak (IROP)', 'Iron Peak (IROP)', 0, true
WHERE NOT EXISTS (SELECT 1 FROM option_value WHERE option_group_id = 45
                  AND (lower(label) = lower('Iron Peak (IROP)') OR lower(value) = lower('Iron Peak (IROP)')))
