SELECT (row_number() OVER (ORDER BY finalized NULLS FIRST, remaining DESC, purchaseorderitemid))::INT AS place,
       purchaseorderitemid, ponumber, finalized, quantity, quantityreceived, remaining
FROM ({{receipt_mismatches}})
QUALIFY place <= 20
