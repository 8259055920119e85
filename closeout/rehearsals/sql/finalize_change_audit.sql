WITH candidate AS ({{finalize_candidates}})
SELECT 'purchaseorderitems' AS table_name, purchaseorderitemid AS row_id, 'finalized' AS column_name,
       finalized::BIGINT AS old_value, 1::BIGINT AS new_value
FROM candidate
UNION ALL SELECT 'purchaseorderitems', purchaseorderitemid, 'onorderinventoryitemid', itemid, NULL FROM candidate
UNION ALL SELECT DISTINCT 'inventoryitems', itemid, '*', NULL, NULL FROM candidate
UNION ALL
SELECT 'purchaseorders', purchaseorderid, 'numberoffinalizeditems', numberoffinalizeditems,
       numberoffinalizeditems + count(*)
FROM candidate JOIN purchaseorders USING (purchaseorderid)
WHERE numberoffinalizeditems IS NOT NULL
GROUP BY purchaseorderid, numberoffinalizeditems
