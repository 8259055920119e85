SELECT l.purchaseorderitemid, l.purchaseorderid, l.finalized, l.onorderinventoryitemid,
       l.purchaseorderitemid IN (SELECT purchaseorderitemid FROM ({{finalize_candidates}})) AS finalized_now,
       CASE WHEN former.onorderinventoryitemid IS NOT NULL THEN i.itemid IS NOT NULL END AS placeholder_present,
       o.numberoffinalizeditems
FROM ({{lines_after_finalization}}) l
JOIN purchaseorderitems former ON former.purchaseorderitemid = l.purchaseorderitemid
LEFT JOIN ({{inventory_after_finalization}}) i ON i.itemid = former.onorderinventoryitemid
LEFT JOIN ({{orders_after_finalization}}) o ON o.purchaseorderid = l.purchaseorderid
