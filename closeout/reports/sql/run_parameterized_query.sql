SELECT purchaseorderid, ponumber, count(*) AS line_count,
       count(*) FILTER (inventory_quantity = 0) AS placeholders_at_zero
FROM ({{lines_in_context}})
WHERE has_order AND coalesce(finalized, 0) = 0 AND quantityreceived > 0
GROUP BY purchaseorderid, ponumber
