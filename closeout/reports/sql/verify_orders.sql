WITH counted AS (
    SELECT o.*, count(l.purchaseorderitemid) AS line_count, count(*) FILTER (l.finalized = 1) AS finalized_lines,
           count(l.itemid) AS existing_links, count(l.onorderinventoryitemid) - count(l.itemid) AS missing_links
    FROM purchaseorders o LEFT JOIN ({{lines_in_context}}) l ON l.purchaseorderid = o.purchaseorderid
    GROUP BY ALL)
SELECT *, CASE WHEN numberoffinalizeditems = finalized_lines THEN 'COUNT MATCHES' ELSE 'COUNT MISMATCH' END AS verdict
FROM counted
