SELECT purchaseorderitemid, logid, changedat, purchaseorderid, ponumber,
       (quantity - quantityreceived)::DECIMAL(19, 4) AS remaining
FROM purchaseorderitemslog LEFT JOIN purchaseorders USING (purchaseorderid)
WHERE changetype IN ('I', 'U') AND finalized = 1 AND quantityreceived > 0 AND quantityreceived < quantity
QUALIFY row_number() OVER (PARTITION BY purchaseorderitemid ORDER BY changedat, logid) = 1
