WITH tested AS (
    SELECT i.itemid, i.onorder IS NOT DISTINCT FROM 1 AS is_placeholder,
           (SELECT count(*) FROM purchaseorderitems l WHERE l.onorderinventoryitemid = i.itemid) = 1 AS single_line,
           NOT EXISTS (FROM purchaseorderitems l WHERE l.onorderinventoryitemid = i.itemid
                       AND (l.quantityreceived >= l.quantity) IS NOT TRUE) AS fully_received,
           NOT EXISTS (FROM inventoryitemlinks k WHERE k.itemid = i.itemid)
           AND NOT EXISTS (FROM inventoryitemlinks k WHERE k.linkeditemid = i.itemid)
           AND NOT EXISTS (FROM inventorytransactions t WHERE t.itemid = i.itemid) AS unreferenced
    FROM inventoryitems i
    WHERE i.itemid IN (SELECT itemid FROM ({{finalize_candidates}})))
SELECT *, is_placeholder AND single_line AND fully_received AND unreferenced AS is_safe FROM tested
