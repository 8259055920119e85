WITH entry AS (
    FROM inventoryitemslog
    WHERE changetype IN ('I', 'U', 'D') AND changedat >= TIMESTAMP '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY itemid ORDER BY changedat DESC, logid DESC) = 1)
SELECT itemid, quantity FROM inventoryitems ANTI JOIN entry USING (itemid)
UNION ALL SELECT itemid, quantity FROM entry WHERE changetype <> 'D'
