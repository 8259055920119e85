SELECT finalized, column_name, count(*) AS line_count, count(*) - count(value) AS null_count,
       null_count / line_count AS null_share, count(DISTINCT value) AS distinct_count
FROM (SELECT finalized, COLUMNS(* EXCLUDE (finalized))::VARCHAR FROM purchaseorderitems)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (finalized))))
GROUP BY finalized, column_name
