SELECT table_name, column_name, ordinal_position::INT AS position,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       ordinal_position = 1 AS is_key,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       (max(length(value)) FILTER (v.data_type = 'VARCHAR'))::INT AS max_length
FROM ({{value_counts}}) v
GROUP BY table_name, column_name, ordinal_position, v.data_type
