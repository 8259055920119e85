SELECT d.itemid, d.itemid IN (SELECT itemid FROM inventoryitems) AS still_exists,
       (SELECT count(*) FROM purchaseorderitems l WHERE l.onorderinventoryitemid = d.itemid) AS line_refs,
       (SELECT count(*) FROM inventoryitemlinks k WHERE k.itemid = d.itemid)
       + (SELECT count(*) FROM inventoryitemlinks k
          WHERE k.linkeditemid = d.itemid AND k.itemid IS DISTINCT FROM k.linkeditemid) AS link_refs,
       (SELECT count(DISTINCT transactionid) FROM inventorytransactions t WHERE t.itemid = d.itemid) AS ledger_refs
FROM ({{deleted_ids_from_logs}}) d
