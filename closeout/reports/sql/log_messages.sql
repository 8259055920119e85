-- Each run log line once, with its time, its message, the ids that it reports and whether its run committed.
WITH split AS (
    SELECT DISTINCT logfile, lineno,
           regexp_extract(linetext, '^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\]', 1) AS stamp_text,
           trim(regexp_replace(linetext, '^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\]', ''), ' ' || chr(13)) AS message
    FROM runloglines),
parsed AS (
    SELECT *, regexp_extract(message, '(?s)^OK: .* Finalized PO Item (\d{1,18}) \(Inventory (\d{1,18})\)$',
                             ['line', 'item']) AS desktop
    FROM split)
SELECT logfile, lineno, message,
       CASE WHEN stamp_text >= '0001' THEN try_strptime(stamp_text, '%Y-%m-%d %H:%M:%S') END AS stamp,
       try_cast(regexp_extract(message, '^Step 1: Deleting inventory item (\d{1,18})$', 1) AS BIGINT) AS step_item,
       try_cast(desktop.item AS BIGINT) AS desktop_item,
       try_cast(concat(regexp_extract(message, '^SUCCESS: Finalized PO Item (\d{1,18})$', 1),
                       regexp_extract(message, '^SUCCESS: PO Item (\d{1,18}) finalized$', 1),
                       desktop.line) AS BIGINT) AS finalized_line,
       bool_or(message = 'Transaction committed successfully!' OR message LIKE '%Changes committed!')
           OVER (PARTITION BY logfile) AS is_committed
FROM parsed
