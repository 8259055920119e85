WITH item AS ({{merged_inventory}}),
line AS ({{merge_line_changes}}),
shifts AS (
    SELECT purchaseorderid, sum(step)::BIGINT AS shift
    FROM (SELECT purchaseorderid, 1 AS step FROM line WHERE finalized = 1
          UNION ALL SELECT purchaseorderid, -1 FROM purchaseorderitems WHERE finalized = 1)
    GROUP BY purchaseorderid),
rechecked AS (
    SELECT c.purchaseorderitemid, c.itemid, l.purchaseorderid, l.finalized, l.onorderinventoryitemid,
           i.itemid IS NOT NULL AS has_item, o.numberoffinalizeditems + coalesce(s.shift, 0) AS numberoffinalizeditems,
           CASE WHEN l.purchaseorderitemid IS NULL THEN 'Line was deleted'
                WHEN l.finalized <> 0 THEN 'Line was closed by another writer'
                WHEN l.onorderinventoryitemid IS DISTINCT FROM c.itemid THEN 'Line has another placeholder'
                WHEN o.purchaseorderid IS NULL THEN 'Order no longer exists'
                WHEN i.itemid IS NULL THEN 'Inventory item not found'
                WHEN i.quantity IS DISTINCT FROM 0 THEN 'Placeholder is no longer at zero'
           END AS skip_reason, skip_reason IS NULL AS finalized_now
    FROM ({{finalize_candidates}}) c
    LEFT JOIN line l ON l.purchaseorderitemid = c.purchaseorderitemid
    LEFT JOIN purchaseorders o ON o.purchaseorderid = l.purchaseorderid
    LEFT JOIN shifts s ON s.purchaseorderid = l.purchaseorderid
    LEFT JOIN item i ON i.itemid = c.itemid)
SELECT purchaseorderitemid, itemid, finalized_now, skip_reason, purchaseorderid,
       CASE WHEN finalized_now THEN 1 ELSE finalized END AS finalized,
       CASE WHEN NOT finalized_now THEN onorderinventoryitemid END AS onorderinventoryitemid,
       has_item AND NOT bool_or(finalized_now) OVER (PARTITION BY itemid) AS placeholder_present,
       numberoffinalizeditems + count(*) FILTER (finalized_now) OVER (PARTITION BY purchaseorderid)
           AS numberoffinalizeditems
FROM rechecked
