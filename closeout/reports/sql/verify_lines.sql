SELECT purchaseorderitemid, purchaseorderid, ponumber, quantity, quantityreceived,
       CASE WHEN finalized = 1 THEN 'FINALIZED' ELSE 'NOT FINALIZED' END AS status,
       CASE WHEN onorderinventoryitemid IS NULL THEN 'NONE'
            WHEN itemid IS NULL THEN 'DELETED'
            ELSE 'EXISTS' END AS link_state,
       onorder, inventory_quantity, status = 'FINALIZED' AND link_state = 'NONE' AS properly_finalized
FROM ({{lines_in_context}})
WHERE has_order
