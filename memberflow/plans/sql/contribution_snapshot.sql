SELECT 'contribution' AS table_name, count(*) AS rows_written, count(*) AS rows_read_back FROM contribution
