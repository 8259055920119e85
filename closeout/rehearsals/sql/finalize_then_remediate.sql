WITH closed AS (
    SELECT *, purchaseorderitemid IN (SELECT purchaseorderitemid FROM ({{any_receipt_decisions}}) WHERE taken)
           AS was_finalized
    FROM purchaseorderitems JOIN purchaseorders USING (purchaseorderid)),
reopened AS (
    SELECT *, coalesce((was_finalized OR finalized = 1 AND onorderinventoryitemid IS NULL)
                       AND quantityreceived > 0 AND quantityreceived < quantity, false) AS was_reopened
    FROM closed)
SELECT purchaseorderitemid, was_finalized, was_reopened, (NOT was_reopened)::INT AS finalized,
       CASE WHEN was_reopened THEN (quantity - quantityreceived)::DECIMAL(18, 4) END AS placeholder_quantity,
       (numberoffinalizeditems
        + sum(was_finalized::INT - was_reopened::INT) OVER (PARTITION BY purchaseorderid))::BIGINT
           AS numberoffinalizeditems
FROM reopened
WHERE was_finalized OR was_reopened
