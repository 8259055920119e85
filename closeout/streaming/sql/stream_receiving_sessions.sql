WITH receipt AS (
    SELECT *, lag(transactedat) OVER (PARTITION BY purchaseorderid ORDER BY transactedat) AS previous
    FROM (SELECT DISTINCT * FROM inventorytransactions)
    WHERE transactiontype = 'RECEIVE' AND purchaseorderid IS NOT NULL AND transactedat IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (transactedat > previous + INTERVAL 30 MINUTE)
              OVER (PARTITION BY purchaseorderid ORDER BY transactedat) AS session_no
    FROM receipt)
SELECT purchaseorderid, min(transactedat) AS session_start, max(transactedat) AS session_end,
       count(*) AS receipt_count, count(DISTINCT purchaseorderitemid) AS line_count,
       coalesce(sum(quantity), 0) AS received_quantity
FROM numbered
GROUP BY purchaseorderid, session_no
