SELECT coalesce(has_order AND coalesce(finalized, 0) = 0 AND inventory_quantity = 0, false) AS by_placeholder,
       coalesce(has_order AND finalized = 0 AND quantityreceived > 0 AND onorder = 1, false) AS by_any_receipt,
       coalesce(has_order AND finalized = 0 AND quantityreceived > 0 AND onorder = 1
                AND quantityreceived >= quantity AND inventory_quantity <= 0, false) AS by_full_receipt,
       receive_status, count(*) AS line_count
FROM ({{lines_in_context}})
GROUP BY ALL
