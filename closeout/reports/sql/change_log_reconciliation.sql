WITH compared AS (
    SELECT 'purchaseorderitems' AS table_name, coalesce(r.purchaseorderitemid, s.purchaseorderitemid) AS row_id,
           r.purchaseorderitemid IS NOT NULL AS has_row, changetype, logid, changedat,
           concat_ws(',',
                     CASE WHEN s.purchaseorderid IS DISTINCT FROM r.purchaseorderid THEN 'purchaseorderid' END,
                     CASE WHEN s.onorderinventoryitemid IS DISTINCT FROM r.onorderinventoryitemid THEN 'onorderinventoryitemid' END,
                     CASE WHEN s.finalized IS DISTINCT FROM r.finalized THEN 'finalized' END,
                     CASE WHEN s.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END,
                     CASE WHEN s.quantityreceived IS DISTINCT FROM r.quantityreceived THEN 'quantityreceived' END) AS differing
    FROM purchaseorderitems r FULL JOIN (
        FROM purchaseorderitemslog WHERE changetype IN ('I', 'U', 'D') AND changedat < TIMESTAMP '2025-06-01'
        QUALIFY row_number() OVER (PARTITION BY purchaseorderitemid ORDER BY changedat DESC, logid DESC) = 1
    ) s ON s.purchaseorderitemid = r.purchaseorderitemid
    UNION ALL
    SELECT 'inventoryitems' AS table_name, coalesce(r.itemid, s.itemid) AS row_id,
           r.itemid IS NOT NULL AS has_row, changetype, logid, changedat,
           concat_ws(',',
                     CASE WHEN s.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END,
                     CASE WHEN s.onorder IS DISTINCT FROM r.onorder THEN 'onorder' END) AS differing
    FROM inventoryitems r FULL JOIN (
        FROM inventoryitemslog WHERE changetype IN ('I', 'U', 'D') AND changedat < TIMESTAMP '2025-06-01'
        QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY changedat DESC, logid DESC) = 1
    ) s ON s.itemid = r.itemid)
SELECT table_name, row_id,
       CASE WHEN changetype IS NULL THEN CASE WHEN table_name = 'purchaseorderitems' THEN 'never_logged' END
            WHEN changetype = 'D' THEN CASE WHEN has_row THEN 'deleted_but_present' END
            WHEN NOT has_row THEN 'unlogged_delete'
            WHEN differing <> '' THEN 'unlogged_change'
       END AS finding,
       logid, changedat, CASE WHEN finding = 'unlogged_change' THEN differing END AS changed_columns
FROM compared
WHERE finding IS NOT NULL
