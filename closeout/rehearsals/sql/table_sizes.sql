-- The size of the tables before and after a full run.
SELECT false AS is_after, count(*) FILTER (finalized = 1) AS finalized_lines,
       count(onorderinventoryitemid) AS linked_lines,
       (SELECT count(*) FROM inventoryitems) AS inventory_rows,
       (SELECT count(*) FROM inventoryitems i WHERE i.quantity = 0) AS zero_rows,
       (SELECT coalesce(sum(numberoffinalizeditems), 0)::BIGINT FROM purchaseorders) AS counter_sum
FROM purchaseorderitems
UNION ALL
SELECT true, count(*) FILTER (finalized = 1), count(onorderinventoryitemid),
       (SELECT count(*) FROM ({{inventory_after_finalization}})),
       (SELECT count(*) FROM ({{inventory_after_finalization}}) i WHERE i.quantity = 0),
       (SELECT coalesce(sum(numberoffinalizeditems), 0)::BIGINT FROM ({{orders_after_finalization}}))
FROM ({{lines_after_finalization}})
