SELECT l.* REPLACE (
    CASE WHEN c.itemid IS NULL THEN l.finalized ELSE 1 END AS finalized,
    CASE WHEN c.itemid IS NULL THEN l.onorderinventoryitemid END AS onorderinventoryitemid)
FROM purchaseorderitems l
LEFT JOIN ({{finalize_candidates}}) c ON c.purchaseorderitemid = l.purchaseorderitemid
