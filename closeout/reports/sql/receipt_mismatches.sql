SELECT *, (quantity::DECIMAL(19, 4) - quantityreceived)::DECIMAL(19, 4) AS remaining
FROM purchaseorderitems JOIN purchaseorders USING (purchaseorderid)
WHERE quantityreceived > 0 AND quantityreceived <> quantity
