SELECT purchaseorderitemid, quantityreceived, itemid, onorder, inventory_quantity,
       CASE WHEN quantity IS NOT NULL
            THEN greatest(quantity::DECIMAL(19, 4) - coalesce(quantityreceived, 0), 0)::DECIMAL(19, 4)
       END AS expected_quantity,
       coalesce(inventory_quantity = expected_quantity, false) AS agrees
FROM ({{lines_in_context}})
WHERE finalized = 0 AND itemid IS NOT NULL
