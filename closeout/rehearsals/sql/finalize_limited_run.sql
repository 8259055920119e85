WITH candidate AS (
    SELECT *, row_number() OVER (ORDER BY ponumber NULLS FIRST, purchaseorderitemid) <= 100 AS taken
    FROM ({{finalize_candidates}}))
SELECT purchaseorderitemid, c.ponumber,
       CASE WHEN taken THEN 'finalized'
            WHEN bool_or(taken) OVER (PARTITION BY itemid) THEN 'stranded'
            ELSE 'waiting' END AS outcome,
       CASE WHEN taken THEN 1 ELSE finalized END AS finalized,
       CASE WHEN NOT taken THEN itemid END AS onorderinventoryitemid,
       numberoffinalizeditems + count(*) FILTER (taken) OVER (PARTITION BY purchaseorderid) AS numberoffinalizeditems
FROM candidate c JOIN purchaseorders USING (purchaseorderid)
