WITH short AS (
    SELECT *, (quantity - quantityreceived)::DECIMAL(19, 4) AS remaining
    FROM purchaseorderitems JOIN purchaseorders USING (purchaseorderid)
    WHERE finalized = 1 AND onorderinventoryitemid IS NULL AND quantityreceived > 0 AND quantityreceived < quantity)
SELECT purchaseorderitemid, purchaseorderid, ponumber, remaining,
       numberoffinalizeditems - count(*) OVER (PARTITION BY purchaseorderid) AS counter_after,
       sum(remaining) OVER () AS total_remaining
FROM short
