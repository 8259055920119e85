WITH present AS (
    FROM (SELECT 'purchaseorders' AS table_name, purchaseorderid AS row_id, COLUMNS(*)::VARCHAR FROM purchaseorders
          UNION ALL BY NAME
          SELECT 'purchaseorderitems' AS table_name, purchaseorderitemid AS row_id, COLUMNS(*)::VARCHAR
          FROM purchaseorderitems
          UNION ALL BY NAME
          SELECT 'inventoryitems' AS table_name, itemid AS row_id, COLUMNS(*)::VARCHAR FROM inventoryitems)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))),
compared AS (
    SELECT table_name, row_id,
           CASE WHEN count(b.value) = 0 THEN 'lost' WHEN count(p.value) = 0 THEN 'revived'
                ELSE 'overwritten' END AS effect,
           string_agg(column_name, ',' ORDER BY ordinal_position) FILTER (p.value IS DISTINCT FROM b.value) AS names
    FROM present p FULL JOIN ({{backup_values}}) b USING (table_name, row_id, column_name)
    GROUP BY table_name, row_id)
SELECT table_name, row_id, effect, CASE WHEN effect = 'overwritten' THEN names END AS changed_columns
FROM compared
WHERE names IS NOT NULL
