WITH claim AS (
    SELECT logfile, lineno, finalized_line AS purchaseorderitemid,
           coalesce(desktop_item,
                    last_value(step_item IGNORE NULLS) OVER (PARTITION BY logfile ORDER BY lineno)) AS itemid
    FROM ({{log_messages}})
    WHERE is_committed
    QUALIFY finalized_line IS NOT NULL)
SELECT c.*,
       CASE WHEN l.finalized IS DISTINCT FROM 1 OR l.onorderinventoryitemid IS NOT NULL THEN 'Not properly finalized'
            WHEN i.itemid IS NOT NULL THEN 'Inventory item still exists'
            ELSE 'OK' END AS verdict
FROM claim c
LEFT JOIN purchaseorderitems l ON l.purchaseorderitemid = c.purchaseorderitemid
LEFT JOIN inventoryitems i ON i.itemid = c.itemid
