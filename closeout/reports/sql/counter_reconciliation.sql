SELECT purchaseorderid, ponumber, numberoffinalizeditems, line_count, finalized_lines AS actual_finalized,
       numberoffinalizeditems - finalized_lines AS drift
FROM ({{verify_orders}})
WHERE finalized_lines > 0 OR finalized_lines <> numberoffinalizeditems
