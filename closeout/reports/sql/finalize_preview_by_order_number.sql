SELECT ponumber, count(*) AS line_count, (sum(count(*)) OVER ())::BIGINT AS total_lines,
       count(*) OVER () AS total_numbers
FROM ({{finalize_candidates}})
GROUP BY ponumber
