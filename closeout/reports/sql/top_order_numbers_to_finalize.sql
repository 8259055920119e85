SELECT (row_number() OVER (ORDER BY count(*) DESC, ponumber NULLS FIRST))::INT AS place,
       ponumber, count(*) AS line_count
FROM ({{finalize_candidates}})
GROUP BY ponumber
QUALIFY place <= 20
