SELECT purchaseorderitemid, unnest([1, 2, 3]) AS step_no, unnest(['delete', 'update', 'increment']) AS operation,
       unnest(['inventoryitems', 'purchaseorderitems', 'purchaseorders']) AS target_table,
       unnest([itemid, purchaseorderitemid, purchaseorderid]) AS target_id,
       ponumber, onorder IS DISTINCT FROM 1 AS on_order_note
FROM ({{finalize_candidates}})
