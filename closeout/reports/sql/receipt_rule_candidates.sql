SELECT purchaseorderitemid, purchaseorderid, ponumber, onorderinventoryitemid, quantity, quantityreceived,
       jobnumber, dimensionstring, coalesce(quantityreceived >= quantity, false) AS fully_received
FROM purchaseorderitems JOIN purchaseorders USING (purchaseorderid)
WHERE finalized = 0 AND quantityreceived > 0 AND onorderinventoryitemid IS NOT NULL
