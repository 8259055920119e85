WITH entry AS (SELECT DISTINCT * FROM purchaseorderitemslog WHERE changetype IN ('I', 'U', 'D')),
calendar AS (
    SELECT unnest(generate_series(date_trunc('week', min(changedat)), max(changedat), INTERVAL 7 DAY)) AS monday
    FROM entry),
state AS (
    SELECT monday, entry.*, changetype <> 'D' AS counts
    FROM calendar JOIN entry ON changedat < monday + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY monday, purchaseorderitemid ORDER BY changedat DESC, logid DESC) = 1),
flagged AS (SELECT *, counts AND coalesce(finalized, 0) = 0 AND quantityreceived > 0 AS waits FROM state)
SELECT monday::DATE AS week_start, count(*) FILTER (counts AND finalized = 1) AS finalized_lines,
       count(*) FILTER (waits AND quantityreceived >= quantity) AS ready_lines,
       count(*) FILTER (waits AND quantityreceived < quantity) AS partial_lines
FROM flagged
GROUP BY monday
