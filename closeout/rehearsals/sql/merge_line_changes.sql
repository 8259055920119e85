WITH entry AS (
    FROM purchaseorderitemslog
    WHERE changetype IN ('I', 'U', 'D') AND changedat >= TIMESTAMP '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY purchaseorderitemid ORDER BY changedat DESC, logid DESC) = 1)
SELECT *, 'kept' AS merge_result FROM purchaseorderitems ANTI JOIN entry USING (purchaseorderitemid)
UNION ALL
SELECT e.* EXCLUDE (logid, changetype, changedat), shapeid, gradeid, sizeid, jobnumber, dimensionstring,
       CASE WHEN l.purchaseorderitemid IS NULL THEN 'inserted' ELSE 'updated' END
FROM entry e LEFT JOIN purchaseorderitems l ON l.purchaseorderitemid = e.purchaseorderitemid
WHERE changetype <> 'D'
