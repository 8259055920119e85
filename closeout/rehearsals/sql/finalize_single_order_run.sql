WITH selected AS (
    SELECT * FROM ({{lines_in_context}})
    WHERE has_order AND finalized = 0 AND quantityreceived > 0 AND quantityreceived >= quantity
      AND onorderinventoryitemid IS NOT NULL),
target AS (
    SELECT purchaseorderid, count(*) AS found,
           count(DISTINCT itemid) FILTER (onorder = 1 AND inventory_quantity <= 0) AS taken
    FROM selected GROUP BY purchaseorderid ORDER BY found DESC, purchaseorderid LIMIT 1)
SELECT purchaseorderid, found IS NOT NULL AS is_target, coalesce(taken, 0) AS finalized_now,
       coalesce(found - taken, 0) AS skipped, numberoffinalizeditems + finalized_now AS numberoffinalizeditems,
       finalized_lines + finalized_now AS finalized_lines
FROM ({{verify_orders}}) LEFT JOIN target USING (purchaseorderid)
