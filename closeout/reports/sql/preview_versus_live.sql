WITH logged AS ({{log_messages}}),
preview AS (
    SELECT DISTINCT logfile,
           try_cast(regexp_extract(message, '^\[DRY RUN\] Would update PO item (\d{1,18}): Finalized=1', 1)
                    AS BIGINT) AS line
    FROM logged WHERE line IS NOT NULL),
followed AS (
    SELECT logfile,
           CASE WHEN line IN (SELECT finalized_line FROM logged WHERE is_committed) THEN 'tool'
                WHEN line IN (SELECT purchaseorderitemid FROM purchaseorderitems WHERE finalized = 1) THEN 'others'
                WHEN line IN (SELECT purchaseorderitemid FROM purchaseorderitems) THEN 'open'
                ELSE 'gone' END AS fate
    FROM preview)
SELECT logfile, count(*) AS previewed, count(*) FILTER (fate = 'tool') AS by_tool,
       count(*) FILTER (fate = 'others') AS by_others, count(*) FILTER (fate = 'open') AS still_open,
       count(*) FILTER (fate = 'gone') AS gone
FROM followed
GROUP BY logfile
