WITH line AS (
    SELECT false AS is_after, * FROM purchaseorderitems UNION ALL SELECT true, * FROM ({{lines_after_finalization}})),
item AS (
    SELECT false AS is_after, * FROM inventoryitems UNION ALL SELECT true, * FROM ({{inventory_after_finalization}})),
hit AS (
    SELECT 'finalized_lines' AS metric, is_after FROM line WHERE finalized = 1
    UNION ALL SELECT 'open_lines', is_after FROM line WHERE finalized = 0
    UNION ALL SELECT 'null_flag_lines', is_after FROM line WHERE finalized IS NULL
    UNION ALL SELECT 'needing_finalization', is_after FROM line WHERE finalized = 0 AND quantityreceived > 0
    UNION ALL SELECT 'inventory_rows', is_after FROM item
    UNION ALL SELECT 'on_order_rows', is_after FROM item WHERE onorder = 1
    UNION ALL SELECT 'zero_rows', is_after FROM item WHERE quantity = 0
    UNION ALL SELECT 'nonzero_rows', is_after FROM item WHERE quantity IS DISTINCT FROM 0
    UNION ALL SELECT unnest(['finalized_lines', 'open_lines', 'null_flag_lines', 'needing_finalization',
                             'inventory_rows', 'on_order_rows', 'zero_rows', 'nonzero_rows']), NULL)
SELECT metric, count(*) FILTER (NOT is_after) AS value_before, count(*) FILTER (is_after) AS value_after,
       value_after - value_before AS difference
FROM hit
GROUP BY metric
