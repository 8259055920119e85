SELECT finalized, CASE WHEN finalized = 1 THEN 'Finalized' ELSE 'Not Finalized' END AS status,
       count(*) AS line_count, sum(quantityreceived) AS total_received,
       count(*) - count(onorderinventoryitemid) AS null_links, count(onorderinventoryitemid) AS set_links,
       count(itemid) AS existing_links
FROM ({{lines_in_context}})
GROUP BY finalized
