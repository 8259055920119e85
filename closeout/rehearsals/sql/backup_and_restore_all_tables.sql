SELECT 'purchaseorders' AS table_name, purchaseorderid AS row_id, count(*) AS copies, *
FROM purchaseorders GROUP BY ALL
UNION ALL BY NAME
SELECT 'purchaseorderitems' AS table_name, purchaseorderitemid AS row_id, count(*) AS copies, *
FROM purchaseorderitems GROUP BY ALL
UNION ALL BY NAME
SELECT 'inventoryitems' AS table_name, itemid AS row_id, count(*) AS copies, *
FROM inventoryitems GROUP BY ALL
UNION ALL BY NAME
SELECT 'inventoryitemlinks' AS table_name, linkid AS row_id, count(*) AS copies, *
FROM inventoryitemlinks GROUP BY ALL
UNION ALL BY NAME
SELECT 'inventorytransactions' AS table_name, transactionid AS row_id, count(*) AS copies, *
FROM inventorytransactions GROUP BY ALL
UNION ALL BY NAME
SELECT 'purchaseorderitemslog' AS table_name, logid AS row_id, count(*) AS copies, *
FROM purchaseorderitemslog GROUP BY ALL
UNION ALL BY NAME
SELECT 'inventoryitemslog' AS table_name, logid AS row_id, count(*) AS copies, *
FROM inventoryitemslog GROUP BY ALL
