WITH used(id) AS (
    SELECT 0 UNION ALL SELECT itemid FROM inventoryitems UNION ALL SELECT itemid FROM inventoryitemslog
    UNION ALL SELECT onorderinventoryitemid FROM purchaseorderitems)
SELECT purchaseorderitemid, 0 AS finalized, counter_after AS numberoffinalizeditems,
       (SELECT max(id) FROM used) + row_number() OVER (ORDER BY l.purchaseorderid, purchaseorderitemid) AS itemid,
       remaining::DECIMAL(18, 4) AS quantity, 1 AS onorder, shapeid, gradeid, sizeid, dimensionstring,
       jobnumber AS job, jobnumber AS originaljob, 0 AS stock, 0 AS reorder
FROM ({{remediate_dry_run}}) JOIN purchaseorderitems l USING (purchaseorderitemid)
