SELECT TRY_CAST(value AS INTEGER) AS code, label, coalesce(trim(string_split(label, ':')[2]), label) AS short_label,
  coalesce(trim(string_split(label, ':')[2]), label) || ' Fund' AS vendor_label
FROM option_value WHERE option_group_id = 102
