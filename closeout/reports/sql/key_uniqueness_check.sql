SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       count(value) FILTER (n > 1) AS repeated_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS max_rows_per_value, row_count = distinct_count AS is_key
FROM ({{value_counts}})
WHERE ordinal_position = 1
   OR table_name || '.' || column_name IN ('purchaseorders.ponumber', 'purchaseorderitems.onorderinventoryitemid')
GROUP BY table_name, column_name
