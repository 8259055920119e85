WITH cell AS (
    FROM (SELECT 'purchaseorders' AS table_name, purchaseorderid AS row_id, COLUMNS(*)::VARCHAR FROM purchaseorders
          UNION ALL BY NAME
          SELECT 'purchaseorderitems' AS table_name, purchaseorderitemid AS row_id, COLUMNS(*)::VARCHAR
          FROM purchaseorderitems
          UNION ALL BY NAME
          SELECT 'inventoryitems' AS table_name, itemid AS row_id, COLUMNS(*)::VARCHAR FROM inventoryitems)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))),
escaped AS (
    SELECT *, replace(replace(replace(regexp_replace(value, '([\\''"])', '\\\1', 'g'),
                                      chr(10), '\n'), chr(13), '\r'), chr(0), '\0') AS text
    FROM cell JOIN ({{database_columns}}) USING (table_name, column_name))
SELECT table_name, row_id,
       '(' || string_agg(CASE WHEN value IS NULL THEN 'NULL'
                              WHEN data_type = 'VARCHAR' THEN '''' || text || ''''
                              ELSE value END, ',' ORDER BY ordinal_position) || ')' AS tuple_text
FROM escaped
GROUP BY table_name, row_id
