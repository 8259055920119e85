WITH unlogged AS (
    SELECT finalized_line AS line, min(stamp) AS finalized_at
    FROM ({{log_messages}})
    WHERE is_committed AND stamp IS NOT NULL AND finalized_line IS NOT NULL
      AND finalized_line NOT IN (SELECT purchaseorderitemid FROM purchaseorderitemslog WHERE finalized = 1)
    GROUP BY finalized_line),
completed AS (
    FROM unlogged LEFT JOIN purchaseorderitemslog ON purchaseorderitemid = line AND changedat <= finalized_at
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY changedat DESC, logid DESC) = 1)
SELECT (SELECT coalesce(max(logid), 0) FROM purchaseorderitemslog) + row_number() OVER (ORDER BY finalized_at, line)
           AS logid,
       'U' AS changetype, finalized_at AS changedat, line AS purchaseorderitemid, purchaseorderid,
       NULL::BIGINT AS onorderinventoryitemid, 1 AS finalized, quantity, quantityreceived
FROM completed
