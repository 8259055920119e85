SELECT table_name, column_name, count(value) AS distinct_count, count(i.itemid) AS matched_count,
       coalesce(sum(n) FILTER (value IS NOT NULL AND i.itemid IS NULL), 0)::BIGINT AS unmatched_rows,
       matched_count / nullif(distinct_count, 0) AS coverage,
       regexp_matches(column_name, 'inventory|item') AS name_suggests
FROM ({{value_counts}}) v LEFT JOIN inventoryitems i ON i.itemid::VARCHAR = v.value
WHERE data_type = 'BIGINT' AND table_name <> 'inventoryitems'
GROUP BY table_name, column_name
