WITH earlier AS ({{finalize_candidates}}),
later AS (
    SELECT purchaseorderitemid, purchaseorderid, itemid
    FROM ({{merge_line_changes}}) l
    JOIN purchaseorders USING (purchaseorderid)
    JOIN ({{merged_inventory}}) i ON i.itemid = l.onorderinventoryitemid
    WHERE coalesce(finalized, 0) = 0 AND i.quantity = 0)
SELECT purchaseorderitemid,
       CASE WHEN purchaseorderitemid IN (SELECT purchaseorderitemid FROM earlier) THEN 'kept' ELSE 'added' END
           AS movement,
       purchaseorderid, itemid
FROM later
UNION ALL
SELECT purchaseorderitemid, 'removed', purchaseorderid, itemid FROM earlier ANTI JOIN later USING (purchaseorderitemid)
