SELECT purchaseorderitemid, count(*) AS movement_count, sum(t.quantity) AS net_received,
       max(transactedat) AS last_movement_at,
       CASE WHEN net_received >= l.quantity THEN 'Fully Received'
            WHEN net_received > 0 THEN 'Partially Received'
            ELSE 'Not Received' END AS receive_status
FROM (SELECT DISTINCT * FROM inventorytransactions) t JOIN purchaseorderitems l USING (purchaseorderitemid)
WHERE transactiontype IN ('RECEIVE', 'RETURN') AND t.quantity IS NOT NULL
GROUP BY purchaseorderitemid, l.quantity
