WITH RECURSIVE candidate AS (
    SELECT *, (count(*) OVER () + 4) // 5 AS size,
           row_number() OVER (ORDER BY ponumber NULLS FIRST, purchaseorderitemid) AS place
    FROM ({{finalize_candidates}})),
queue(batch_no, place, itemid, size, taken) AS (
    SELECT 1, place, itemid, size, place <= size FROM candidate
    UNION ALL
    SELECT batch_no + 1, place, itemid, size, row_number() OVER (ORDER BY place) <= size
    FROM (FROM queue QUALIFY NOT bool_or(taken) OVER (PARTITION BY itemid)))
SELECT purchaseorderitemid, batch_no AS round_no,
       CASE WHEN taken THEN 1 ELSE finalized END AS finalized,
       CASE WHEN taken IS NULL THEN c.itemid END AS onorderinventoryitemid,
       numberoffinalizeditems + count(taken) OVER (PARTITION BY purchaseorderid) AS numberoffinalizeditems
FROM candidate c
JOIN purchaseorders USING (purchaseorderid)
LEFT JOIN (FROM queue WHERE taken) q ON q.place = c.place
