SELECT 1 AS run_no, ponumber, count(*) FILTER (fully_received) AS selected_lines,
       count(*) FILTER (NOT fully_received) AS partial_lines,
       coalesce(sum(quantity::DECIMAL(19, 4) - quantityreceived) FILTER (NOT fully_received), 0)::DECIMAL(38, 4)
           AS partial_remaining,
       0::BIGINT AS finalized_lines
FROM ({{receipt_rule_candidates}})
WHERE quantity IS NOT NULL
GROUP BY ponumber
UNION ALL
SELECT 2, ponumber, count(*), 0, 0, count(*) FROM ({{finalize_candidates}}) GROUP BY ponumber
