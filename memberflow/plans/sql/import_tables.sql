WITH doc AS (SELECT DISTINCT option_group_id, label FROM option_value WHERE is_active)
SELECT d.option_group_id, d.label, min(o.id) AS option_id, false AS inserted
FROM doc d JOIN option_value o ON o.option_group_id = d.option_group_id AND o.label = d.label
GROUP BY d.option_group_id, d.label
