WITH backlog AS (SELECT * FROM ({{lines_in_context}}) WHERE finalized = 0 AND quantityreceived > 0),
sharing AS (SELECT count(itemid) AS lines FROM backlog GROUP BY itemid)
SELECT count(*) AS line_count, sum(quantity) AS total_quantity, sum(quantityreceived) AS total_received,
       count(itemid) AS linked_lines, count(DISTINCT itemid) AS placeholders,
       (SELECT coalesce(max(lines), 0) FROM sharing) AS max_lines_per_placeholder,
       count(*) = count(DISTINCT itemid) AS one_to_one
FROM backlog
