WITH saved AS (SELECT * EXCLUDE (ponumber, numberoffinalizeditems) FROM ({{backup_rows}})
               WHERE table_name <> 'purchaseorders'),
entry AS (
    FROM (SELECT 'purchaseorderitems' AS table_name, purchaseorderitemid AS row_id, * FROM purchaseorderitemslog
          UNION ALL BY NAME
          SELECT 'inventoryitems' AS table_name, itemid AS row_id, * FROM inventoryitemslog)
    WHERE changetype IN ('I', 'U', 'D') AND changedat >= TIMESTAMP '2025-02-01' AND changedat < TIMESTAMP '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY changedat DESC, logid DESC) = 1)
SELECT * FROM saved ANTI JOIN entry USING (table_name, row_id)
UNION ALL
SELECT table_name, row_id, e.purchaseorderid, e.onorderinventoryitemid, e.finalized, e.quantity, e.quantityreceived,
       e.onorder, s.dimensionstring
FROM entry e LEFT JOIN saved s USING (table_name, row_id)
WHERE changetype <> 'D'
