WITH zero AS (SELECT * FROM inventoryitems WHERE quantity = 0),
linked AS (SELECT * FROM ({{lines_in_context}}) WHERE inventory_quantity = 0),
still_open AS (SELECT * FROM linked WHERE coalesce(finalized, 0) = 0)
SELECT 'funnel' AS report_section, 'zero_rows' AS label, count(*) AS row_count FROM zero
UNION ALL SELECT 'funnel', 'linked_lines', count(*) FROM linked
UNION ALL SELECT 'funnel', 'open_lines', count(*) FROM still_open
UNION ALL SELECT 'funnel', 'with_order', count(*) FROM still_open WHERE has_order
UNION ALL SELECT 'on_order', coalesce(onorder::VARCHAR, 'NULL'), count(*) FROM zero GROUP BY onorder
UNION ALL SELECT 'receive_status', receive_status, count(*) FROM still_open GROUP BY receive_status
