SELECT (row_number() OVER (ORDER BY count(*) DESC, purchaseorderid))::INT AS place,
       purchaseorderid, ponumber, numberoffinalizeditems, count(*) AS line_count
FROM purchaseorderitems JOIN purchaseorders USING (purchaseorderid)
WHERE finalized = 0 AND quantityreceived > 0
GROUP BY purchaseorderid, ponumber, numberoffinalizeditems
QUALIFY place <= 10
