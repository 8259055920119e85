WITH sized AS (SELECT table_name, column_name, sum(n)::BIGINT AS n FROM ({{value_counts}}) GROUP BY ALL)
SELECT table_name, max(n) AS row_count, count(*)::INT AS column_count,
       coalesce(string_agg(column_name, ',' ORDER BY column_name)
                FILTER (regexp_matches(column_name, 'received|final|quantity')), '') AS matching_columns,
       bool_or(regexp_matches(column_name, 'received|final')) AS tracks_finalization
FROM sized
GROUP BY table_name
