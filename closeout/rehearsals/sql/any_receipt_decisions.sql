-- The lines that the any-receipt rule selects, and what a live run does with each.
WITH decided AS (
    SELECT *,
           CASE WHEN itemid IS NULL THEN 'not_found'
                WHEN onorder IS DISTINCT FROM 1 THEN 'not_on_order'
                WHEN row_number() OVER (PARTITION BY itemid ORDER BY purchaseorderid, purchaseorderitemid) > 1
                    THEN 'not_found'
                ELSE 'finalized' END AS outcome
    FROM ({{lines_in_context}})
    WHERE has_order AND finalized = 0 AND quantityreceived > 0 AND onorderinventoryitemid IS NOT NULL)
SELECT *, outcome = 'finalized' AS taken,
       numberoffinalizeditems + count(*) FILTER (outcome = 'finalized') OVER (PARTITION BY purchaseorderid) AS counter
FROM decided
