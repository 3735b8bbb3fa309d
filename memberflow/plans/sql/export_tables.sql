SELECT option_group_id AS option_group, label, arg_min(value, id) AS value, arg_min(name, id) AS name,
  arg_min(weight, id) AS weight
FROM option_value WHERE is_active GROUP BY option_group_id, label
