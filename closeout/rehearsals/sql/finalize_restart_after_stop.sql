SELECT o.purchaseorderid, o.numberoffinalizeditems AS counter_after_stop,
       o.numberoffinalizeditems + count(c.itemid) AS counter_after_restart,
       counter_after_restart AS counter_after_repeat,
       count(c.itemid) AS finalized_by_restart, 0::BIGINT AS finalized_by_repeat
FROM purchaseorders o LEFT JOIN ({{finalize_candidates}}) c ON c.purchaseorderid = o.purchaseorderid
GROUP BY o.purchaseorderid, o.numberoffinalizeditems
