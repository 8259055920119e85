WITH emptied AS (
    SELECT itemid, min(changedat) AS zero_at
    FROM inventoryitemslog
    WHERE changetype = 'U' AND quantity = 0 AND changedat >= TIMESTAMP '2025-06-01'
    GROUP BY itemid)
SELECT purchaseorderitemid, itemid, zero_at, 1 AS finalized, NULL::BIGINT AS onorderinventoryitemid,
       numberoffinalizeditems + count(*) OVER (PARTITION BY purchaseorderid) AS numberoffinalizeditems
FROM ({{lines_in_context}}) l JOIN emptied USING (itemid)
WHERE has_order AND coalesce(l.finalized, 0) = 0
