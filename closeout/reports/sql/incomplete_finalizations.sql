SELECT purchaseorderitemid, purchaseorderid, ponumber, itemid, onorder
FROM ({{lines_in_context}})
WHERE has_order AND finalized = 1 AND inventory_quantity = 0
