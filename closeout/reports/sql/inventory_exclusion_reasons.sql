WITH line AS (SELECT *, coalesce(finalized, 0) = 0 AS is_open FROM ({{lines_in_context}}))
SELECT i.itemid, count(l.itemid) AS linked_lines,
       CASE WHEN i.quantity IS NULL THEN 'unknown_quantity'
            WHEN i.quantity = 0 AND bool_or(is_open AND has_order) THEN 'candidate'
            WHEN i.quantity = 0 AND bool_or(is_open) THEN 'no_order'
            WHEN i.quantity = 0 AND count(l.itemid) > 0 THEN 'already_finalized'
            WHEN i.quantity = 0 THEN 'unlinked_zero'
            WHEN count(l.itemid) = 0 THEN 'unlinked_stock'
            WHEN bool_or(is_open AND quantityreceived > 0 AND quantityreceived < l.quantity) THEN 'partly_received'
            WHEN bool_or(is_open AND coalesce(quantityreceived, 0) <= 0) THEN 'not_received'
            ELSE 'other_linked' END AS reason
FROM inventoryitems i LEFT JOIN line l ON l.itemid = i.itemid
GROUP BY i.itemid, i.quantity
