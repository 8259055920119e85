SELECT purchaseorderitemid, outcome, CASE WHEN taken THEN inventory_quantity END AS deleted_quantity,
       taken::INT AS finalized, CASE WHEN NOT taken THEN onorderinventoryitemid END AS onorderinventoryitemid,
       counter AS numberoffinalizeditems
FROM ({{any_receipt_decisions}})
