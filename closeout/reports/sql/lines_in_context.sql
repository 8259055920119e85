-- Every line with its order and its placeholder, where they exist.
SELECT l.*, o.purchaseorderid IS NOT NULL AS has_order, o.ponumber, o.numberoffinalizeditems,
       i.itemid, i.quantity AS inventory_quantity, i.onorder,
       CASE WHEN l.quantityreceived >= l.quantity THEN 'Fully Received'
            WHEN l.quantityreceived > 0 THEN 'Partially Received'
            ELSE 'Not Received' END AS receive_status
FROM purchaseorderitems l
LEFT JOIN purchaseorders o ON o.purchaseorderid = l.purchaseorderid
LEFT JOIN inventoryitems i ON i.itemid = l.onorderinventoryitemid
