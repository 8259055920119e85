SELECT purchaseorderitemid,
       CASE outcome WHEN 'not_found' THEN 'Inventory item not found'
                    WHEN 'not_on_order' THEN 'Inventory item OnOrder != 1' END AS skip_reason,
       coalesce(quantityreceived < quantity, false) AS partial_warning,
       taken AND coalesce(inventory_quantity > 0, true) AS quantity_warning,
       taken::INT AS finalized, counter AS numberoffinalizeditems
FROM ({{any_receipt_decisions}})
