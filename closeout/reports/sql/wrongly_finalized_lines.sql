SELECT purchaseorderitemid, ponumber, quantity, quantityreceived, onorderinventoryitemid, remaining,
       CASE WHEN remaining > 0 THEN 'partial' ELSE 'over' END AS receipt_class,
       sum(greatest(remaining, 0)) OVER () AS total_remaining
FROM ({{receipt_mismatches}})
WHERE finalized = 1
