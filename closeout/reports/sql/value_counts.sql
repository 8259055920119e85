-- How many rows hold each value, as text, in each column. An empty table's columns have one null with count 0.
WITH cell AS (
    FROM (SELECT 'purchaseorders' AS table_name, COLUMNS(*)::VARCHAR FROM purchaseorders
          UNION ALL BY NAME SELECT 'purchaseorderitems' AS table_name, COLUMNS(*)::VARCHAR FROM purchaseorderitems
          UNION ALL BY NAME SELECT 'inventoryitems' AS table_name, COLUMNS(*)::VARCHAR FROM inventoryitems
          UNION ALL BY NAME SELECT 'inventoryitemlinks' AS table_name, COLUMNS(*)::VARCHAR FROM inventoryitemlinks
          UNION ALL BY NAME SELECT 'inventorytransactions' AS table_name, COLUMNS(*)::VARCHAR FROM inventorytransactions
          UNION ALL BY NAME SELECT 'purchaseorderitemslog' AS table_name, COLUMNS(*)::VARCHAR FROM purchaseorderitemslog
          UNION ALL BY NAME SELECT 'inventoryitemslog' AS table_name, COLUMNS(*)::VARCHAR FROM inventoryitemslog)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name)))))
SELECT c.*, cell.value, count(cell.table_name) AS n
FROM ({{database_columns}}) c LEFT JOIN cell ON cell.table_name = c.table_name AND cell.column_name = c.column_name
GROUP BY ALL
