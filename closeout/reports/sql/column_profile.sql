SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       min(try_cast(value AS DECIMAL(38, 4))) AS min_value, max(try_cast(value AS DECIMAL(38, 4))) AS max_value
FROM ({{value_counts}})
WHERE regexp_matches(column_name, 'final|onorder|on_order|received|quantity|purchaseorder')
GROUP BY table_name, column_name
