SELECT amount_level, list_filter(string_split(amount_level, chr(1)), lambda x: x <> '') AS levels,
  chr(1) || array_to_string(list_filter(string_split(amount_level, chr(1)), lambda x: x <> ''), chr(1)) || chr(1) AS encoded,
  count(DISTINCT id) AS payments
FROM contribution WHERE amount_level IS NOT NULL GROUP BY amount_level
