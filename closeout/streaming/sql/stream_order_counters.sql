WITH state AS (
    FROM purchaseorderitemslog
    WHERE changetype IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY purchaseorderitemid ORDER BY changedat DESC, logid DESC) = 1)
SELECT purchaseorderid, count(*) AS line_count, count(*) FILTER (finalized = 1) AS finalized_lines,
       count(*) FILTER (coalesce(finalized, 0) = 0 AND quantityreceived > 0 AND quantityreceived >= quantity)
           AS ready_lines
FROM state
WHERE changetype <> 'D' AND purchaseorderid IS NOT NULL
GROUP BY purchaseorderid
