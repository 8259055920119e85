WITH decided AS (
    SELECT *,
           CASE WHEN itemid IS NULL THEN 'Inventory item not found'
                WHEN onorder IS DISTINCT FROM 1 THEN 'Inventory item OnOrder != 1'
                WHEN inventory_quantity IS NULL THEN 'Inventory has Qty=None'
                WHEN inventory_quantity > 0 THEN 'Inventory has Qty=' || inventory_quantity
                WHEN row_number() OVER (PARTITION BY itemid ORDER BY purchaseorderid, purchaseorderitemid) > 1
                    THEN 'Inventory item not found'
           END AS skip_reason
    FROM ({{lines_in_context}})
    WHERE has_order AND finalized = 0 AND quantityreceived > 0 AND quantityreceived >= quantity
      AND onorderinventoryitemid IS NOT NULL)
SELECT purchaseorderitemid, skip_reason, (skip_reason IS NULL)::INT AS finalized,
       CASE WHEN skip_reason IS NOT NULL THEN onorderinventoryitemid END AS onorderinventoryitemid,
       numberoffinalizeditems + count(*) FILTER (skip_reason IS NULL) OVER (PARTITION BY purchaseorderid)
           AS numberoffinalizeditems
FROM decided
