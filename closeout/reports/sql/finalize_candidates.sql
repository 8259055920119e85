SELECT purchaseorderitemid, purchaseorderid, finalized, quantity AS ordered_quantity, quantityreceived,
       itemid, inventory_quantity, onorder, ponumber
FROM ({{lines_in_context}})
WHERE has_order AND coalesce(finalized, 0) = 0 AND inventory_quantity = 0
