SELECT purchaseorderitemid, purchaseorderid, onorderinventoryitemid, finalized, quantity, quantityreceived
FROM ({{lines_in_context}})
WHERE onorderinventoryitemid IS NOT NULL AND itemid IS NULL
