WITH posted AS (
    SELECT purchaseorderitemid, sum(quantity) AS posted_quantity
    FROM (SELECT DISTINCT * FROM inventorytransactions)
    WHERE transactiontype = 'RECEIVE' AND quantity > 0 AND coalesce(transactedat, postedat) >= TIMESTAMP '2025-06-01'
    GROUP BY purchaseorderitemid),
line AS (
    SELECT *, sum(posted_quantity) OVER (PARTITION BY itemid) AS drawn
    FROM ({{lines_in_context}}) JOIN posted USING (purchaseorderitemid)
    WHERE coalesce(finalized, 0) = 0)
SELECT purchaseorderitemid, posted_quantity, coalesce(quantityreceived, 0) + posted_quantity AS quantityreceived,
       (CASE WHEN inventory_quantity > 0 THEN greatest(inventory_quantity - drawn, 0)
             ELSE inventory_quantity END)::DECIMAL(18, 4) AS placeholder_quantity,
       coalesce(placeholder_quantity = 0, false) AS placeholder_zero
FROM line
