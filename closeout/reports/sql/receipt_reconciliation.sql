WITH ledger AS (
    SELECT purchaseorderitemid, sum(quantity) AS total, count(*) AS movements
    FROM (SELECT DISTINCT * FROM inventorytransactions)
    WHERE transactiontype IN ('RECEIVE', 'RETURN') AND purchaseorderitemid IS NOT NULL AND quantity IS NOT NULL
      AND coalesce(transactedat, postedat) < TIMESTAMP '2025-06-01'
    GROUP BY purchaseorderitemid)
SELECT coalesce(l.purchaseorderitemid, g.purchaseorderitemid) AS purchaseorderitemid,
       l.purchaseorderitemid IS NOT NULL AS line_exists, quantityreceived,
       coalesce(total, 0) AS ledger_quantity, coalesce(movements, 0) AS ledger_rows,
       coalesce(quantityreceived, 0) - ledger_quantity AS difference
FROM purchaseorderitems l FULL JOIN ledger g ON g.purchaseorderitemid = l.purchaseorderitemid
WHERE difference <> 0
