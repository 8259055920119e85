WITH line AS ({{lines_in_context}}),
labelled AS (
    SELECT 'received_open' AS state_name, 10 AS size, * FROM line WHERE finalized = 0 AND quantityreceived > 0
    UNION ALL SELECT 'finalized_received', 5, * FROM line WHERE finalized = 1 AND quantityreceived > 0
    UNION ALL SELECT 'properly_finalized', 5, * FROM line
        WHERE finalized = 1 AND has_order AND onorderinventoryitemid IS NULL
    UNION ALL SELECT 'incomplete', 10, * FROM line WHERE finalized = 1 AND has_order AND inventory_quantity = 0)
SELECT state_name, purchaseorderitemid, purchaseorderid, onorderinventoryitemid, finalized, quantity,
       quantityreceived, jobnumber, dimensionstring
FROM labelled
QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY purchaseorderitemid) <= size
