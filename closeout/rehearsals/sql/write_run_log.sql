WITH item AS (
    SELECT *, row_number() OVER (ORDER BY ponumber NULLS FIRST, purchaseorderitemid) AS item_no,
           regexp_replace(coalesce(ponumber, 'None'), '[\r\n]', ' ', 'g') AS shown
    FROM ({{finalize_candidates}}))
SELECT item_no, unnest([1, 2, 3, 4, 5]) AS message_no,
       unnest(['Processing: PO# ' || shown || ', PO Item ' || purchaseorderitemid || ', Inventory Item ' || itemid,
               'Step 1: Deleting inventory item ' || itemid,
               'Step 2: Updating PO item ' || purchaseorderitemid,
               'Step 3: Incrementing NumberOfFinalizedItems for PO ' || purchaseorderid,
               'SUCCESS: Finalized PO Item ' || purchaseorderitemid]) AS message
FROM item
