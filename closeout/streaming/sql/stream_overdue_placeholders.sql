WITH emptied AS (
    SELECT itemid, min(changedat) AS zero_at
    FROM inventoryitemslog
    WHERE changetype IN ('I', 'U') AND onorder = 1 AND quantity = 0
    GROUP BY itemid),
followed AS (
    SELECT *, (SELECT min(changedat) FROM inventoryitemslog d
               WHERE d.itemid = e.itemid AND changetype = 'D' AND changedat >= zero_at) AS deleted_at
    FROM emptied e)
FROM followed
WHERE zero_at + INTERVAL 7 DAY < (SELECT max(changedat) FROM inventoryitemslog)
  AND (deleted_at IS NULL OR deleted_at > zero_at + INTERVAL 7 DAY)
