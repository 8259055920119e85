SELECT itemid, onorder, job, dimensionstring,
       CASE WHEN onorder = 1 THEN 'placeholder' ELSE 'real inventory' END AS row_kind
FROM inventoryitems i
WHERE quantity = 0 AND NOT EXISTS (FROM purchaseorderitems l WHERE l.onorderinventoryitemid = i.itemid)
