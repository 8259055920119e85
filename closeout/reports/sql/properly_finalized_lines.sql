SELECT purchaseorderitemid, purchaseorderid, ponumber, quantity, quantityreceived, receive_status
FROM ({{lines_in_context}})
WHERE has_order AND finalized = 1 AND onorderinventoryitemid IS NULL
