SELECT purchaseorderitemid, purchaseorderid, onorderinventoryitemid, quantity, quantityreceived, ponumber,
       (quantity::DECIMAL(19, 4) - quantityreceived)::DECIMAL(19, 4) AS remaining
FROM ({{receipt_rule_candidates}})
WHERE quantityreceived < quantity
