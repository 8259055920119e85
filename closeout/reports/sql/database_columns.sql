SELECT table_name, column_name, ordinal_position, data_type
FROM information_schema.columns
WHERE table_name IN ('purchaseorders', 'purchaseorderitems', 'inventoryitems', 'inventoryitemlinks',
                     'inventorytransactions', 'purchaseorderitemslog', 'inventoryitemslog')
