WITH checked AS (
    SELECT 'purchaseorders' AS table_name, purchaseorderid AS row_id, [
        CASE WHEN ponumber IS NULL OR trim(ponumber, ' ') = '' THEN 'no_number' END,
        CASE WHEN count(ponumber) OVER (PARTITION BY ponumber) > 1 THEN 'repeated_number' END,
        CASE WHEN coalesce(numberoffinalizeditems, -1) < 0 THEN 'bad_counter' END] AS rules
    FROM purchaseorders
    UNION ALL
    SELECT 'purchaseorderitems', purchaseorderitemid, [
        CASE WHEN finalized NOT IN (0, 1) THEN 'bad_flag' END,
        CASE WHEN NOT has_order THEN 'no_order' END,
        CASE WHEN coalesce(quantity, -1) < 0 OR quantityreceived < 0 THEN 'bad_quantity' END,
        CASE WHEN coalesce(finalized, 0) = 0 AND onorderinventoryitemid IS NULL THEN 'open_without_link' END,
        CASE WHEN finalized = 1 AND onorderinventoryitemid IS NOT NULL THEN 'finalized_with_link' END,
        CASE WHEN onorderinventoryitemid IS NOT NULL AND itemid IS NULL THEN 'dangling_link' END,
        CASE WHEN count(onorderinventoryitemid) OVER (PARTITION BY onorderinventoryitemid) > 1 THEN 'shared_link' END]
    FROM ({{lines_in_context}})
    UNION ALL
    SELECT 'inventoryitems', itemid, [
        CASE WHEN coalesce(onorder, -1) NOT IN (0, 1) THEN 'bad_flag' END,
        CASE WHEN coalesce(quantity, -1) < 0 THEN 'bad_quantity' END,
        CASE WHEN onorder = 1 AND NOT EXISTS (FROM purchaseorderitems l WHERE l.onorderinventoryitemid = i.itemid)
             THEN 'unlinked_placeholder' END]
    FROM inventoryitems i)
FROM (SELECT table_name, row_id, unnest(rules) AS rule_name FROM checked) WHERE rule_name IS NOT NULL
