WITH cleaned AS ({{incomplete_finalizations}})
SELECT purchaseorderitemid, itemid, NULL::BIGINT AS onorderinventoryitemid,
       EXISTS (FROM purchaseorderitems l WHERE l.onorderinventoryitemid = c.itemid
               AND l.purchaseorderitemid NOT IN (SELECT purchaseorderitemid FROM cleaned)) AS placeholder_present,
       numberoffinalizeditems
FROM cleaned c JOIN purchaseorders USING (purchaseorderid)
