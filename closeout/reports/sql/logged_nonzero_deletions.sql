WITH fact AS (
    SELECT logfile, lineno AS place, step_item,
           max(CASE WHEN message LIKE 'Processing%' THEN lineno END)
               OVER (PARTITION BY logfile ORDER BY lineno) AS block,
           try_cast(regexp_extract(message, '(?s)^Processing PO Item (\d{1,18}) \(PO# .*\)$', 1) AS BIGINT) AS line,
           try_cast(regexp_extract(message, '(?s)^- Inventory item found: OnOrder=.*, Qty=(\d{1,14}(\.\d{1,4})?)$', 1)
                    AS DECIMAL(18, 4)) AS held
    FROM ({{log_messages}})
    WHERE is_committed)
SELECT logfile, block AS lineno, max(line) AS purchaseorderitemid,
       arg_min(step_item, place) FILTER (step_item IS NOT NULL) AS itemid,
       arg_min(held, place) FILTER (held IS NOT NULL) AS lost_quantity
FROM fact
GROUP BY logfile, block
HAVING purchaseorderitemid IS NOT NULL AND itemid IS NOT NULL AND lost_quantity > 0
