SELECT CASE WHEN itemid IS NULL THEN 'Inventory item not found'
            WHEN onorder IS DISTINCT FROM 1 THEN 'Inventory item OnOrder != 1'
            WHEN inventory_quantity IS NULL THEN 'Inventory has Qty=None'
            WHEN inventory_quantity > 0 THEN 'Inventory has Qty=' || inventory_quantity
            ELSE 'Would finalize' END AS outcome,
       count(*) AS line_count, (sum(count(*)) OVER ())::BIGINT AS total_found
FROM ({{lines_in_context}})
WHERE has_order AND finalized = 0 AND quantityreceived > 0 AND quantityreceived >= quantity
  AND onorderinventoryitemid IS NOT NULL
GROUP BY outcome
