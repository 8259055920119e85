WITH amount AS (
    SELECT jobnumber AS job, shapeid, gradeid, sizeid, 'open' AS kind,
           quantity::DECIMAL(19, 4) - coalesce(quantityreceived, 0) AS quantity
    FROM purchaseorderitems l WHERE coalesce(finalized, 0) = 0 AND l.quantity > coalesce(quantityreceived, 0)
    UNION ALL
    SELECT jobnumber, shapeid, gradeid, sizeid, 'finalized', quantity - quantityreceived
    FROM purchaseorderitems WHERE finalized = 1 AND quantityreceived > 0 AND quantityreceived < quantity
    UNION ALL
    SELECT job, shapeid, gradeid, sizeid, 'tracked', quantity FROM inventoryitems WHERE onorder = 1),
summed AS (
    SELECT job, shapeid, gradeid, sizeid,
           coalesce(sum(quantity) FILTER (kind = 'open'), 0) AS open_remaining,
           coalesce(sum(quantity) FILTER (kind = 'finalized'), 0) AS finalized_remaining,
           coalesce(sum(quantity) FILTER (kind = 'tracked'), 0) AS tracked
    FROM amount GROUP BY ALL)
SELECT *, open_remaining + finalized_remaining - tracked AS untracked FROM summed WHERE untracked <> 0
