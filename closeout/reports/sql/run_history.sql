WITH logged AS (
    SELECT *, try_cast(regexp_extract(message, '^Found (\d{1,18}) items to ', 1) AS BIGINT) AS found
    FROM ({{log_messages}}))
SELECT logfile, min(stamp) AS started_at, max(stamp) AS ended_at,
       arg_min(found, lineno) FILTER (found IS NOT NULL) AS found_count,
       count(*) FILTER (message LIKE 'SUCCESS: %' OR message LIKE 'OK: %') AS processed_count,
       count(*) FILTER (message LIKE '%Skipping.') AS skipped_count,
       count(*) FILTER (message LIKE 'FAIL: %' OR message LIKE 'VERIFY FAIL: %') AS failed_count,
       CASE WHEN bool_or(is_committed) THEN 'committed'
            WHEN bool_or(message LIKE 'Transaction rolled back%' OR message LIKE '%ROLLED BACK!') THEN 'rolled_back'
            WHEN bool_or(message LIKE 'ERROR:%') THEN 'error'
            WHEN bool_or(message = 'Aborted by user.') THEN 'aborted'
            WHEN bool_or(message LIKE '[DRY RUN]%') THEN 'dry_run'
            WHEN found_count = 0 THEN 'empty'
            ELSE 'unfinished' END AS outcome
FROM logged
GROUP BY logfile
