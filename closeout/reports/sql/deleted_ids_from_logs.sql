WITH deleted AS (
    SELECT coalesce(step_item, desktop_item) AS itemid, count(*) AS deletion_count, min(logfile) AS first_logfile,
           min(stamp) AS deleted_at
    FROM ({{log_messages}})
    WHERE is_committed AND itemid IS NOT NULL
    GROUP BY itemid)
SELECT *, itemid IN (SELECT itemid FROM inventoryitemslog WHERE changetype = 'D') AS in_change_log FROM deleted
