WITH size AS ({{table_sizes}}),
closed AS (FROM ({{lines_after_finalization}}) JOIN purchaseorders USING (purchaseorderid) WHERE finalized = 1),
short AS (FROM closed WHERE onorderinventoryitemid IS NULL AND quantityreceived > 0 AND quantityreceived < quantity),
remediated AS (
    SELECT finalized_lines - (SELECT count(*) FROM short) AS finalized_lines,
           linked_lines + (SELECT count(*) FROM short) AS linked_lines,
           inventory_rows + (SELECT count(*) FROM short) AS inventory_rows, zero_rows,
           counter_sum - (SELECT count(numberoffinalizeditems) FROM short) AS counter_sum
    FROM size WHERE is_after)
SELECT CASE WHEN is_after THEN 'finalize' ELSE 'input' END AS stage, * EXCLUDE (is_after) FROM size
UNION ALL SELECT 'remediate', * FROM remediated
UNION ALL
SELECT 'recount', * EXCLUDE (counter_sum), (SELECT count(*) FROM closed) - (SELECT count(*) FROM short)
FROM remediated
