SELECT o.purchaseorderid, o.ponumber, o.numberoffinalizeditems + count(c.itemid) AS numberoffinalizeditems
FROM purchaseorders o
LEFT JOIN ({{finalize_candidates}}) c ON c.purchaseorderid = o.purchaseorderid
GROUP BY o.purchaseorderid, o.ponumber, o.numberoffinalizeditems
