WITH selected AS ({{finalize_full_receipt_run}})
SELECT 'skipped' AS metric, skip_reason, count(*) AS line_count
FROM selected WHERE skip_reason IS NOT NULL GROUP BY skip_reason
UNION ALL SELECT 'found', NULL, count(*) FROM selected
UNION ALL SELECT 'processed', NULL, count(*) FROM selected WHERE skip_reason IS NULL
UNION ALL SELECT 'verified', NULL, count(*) FROM selected WHERE finalized = 1 AND onorderinventoryitemid IS NULL
