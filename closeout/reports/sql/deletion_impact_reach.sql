WITH RECURSIVE reach(itemid, hops, source_itemid) USING KEY (itemid) AS (
    SELECT DISTINCT itemid, 0, itemid FROM ({{finalize_candidates}})
    UNION ALL
    SELECT k.linkeditemid, min(r.hops) + 1, min(r.source_itemid)
    FROM reach r JOIN inventoryitemlinks k ON k.itemid = r.itemid
    WHERE k.linkeditemid NOT IN (SELECT itemid FROM recurring.reach)
    GROUP BY k.linkeditemid)
SELECT r.*, i.itemid IS NOT NULL AS in_inventory, i.quantity
FROM reach r LEFT JOIN inventoryitems i ON i.itemid = r.itemid
