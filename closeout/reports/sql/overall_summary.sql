SELECT count(*) FILTER (finalized = 1) AS finalized_lines,
       count(*) FILTER (finalized = 0) AS open_lines,
       count(*) FILTER (finalized IS NULL) AS null_flag_lines,
       count(*) FILTER (finalized = 0 AND quantityreceived > 0) AS needing_finalization,
       (SELECT count(*) FROM inventoryitems) AS inventory_rows,
       (SELECT count(*) FROM inventoryitems WHERE onorder = 1) AS on_order_rows,
       (SELECT count(*) FROM inventoryitems WHERE onorder = 0) AS stock_rows,
       (SELECT count(*) FROM inventoryitems i WHERE i.quantity = 0) AS zero_rows
FROM purchaseorderitems
