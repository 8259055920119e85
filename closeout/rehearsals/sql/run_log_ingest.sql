WITH located AS (
    SELECT *, regexp_extract(logfile, '(?:^|/)(\d{4}-\d\d-\d\d)_run(\d{1,9})/[^/]*$', ['day', 'number']) AS folder
    FROM ({{log_messages}}))
SELECT logfile, lineno, CASE WHEN logfile LIKE '%/%' THEN split_part(logfile, '/', 1) END AS workstation,
       CASE WHEN folder.day >= '0001' THEN try_cast(folder.day AS DATE) END AS run_date,
       CASE WHEN run_date IS NOT NULL THEN try_cast(folder.number AS INT) END AS run_no,
       last_value(stamp IGNORE NULLS) OVER (PARTITION BY logfile ORDER BY lineno) AS logged_at,
       stamp IS NOT NULL AS has_own_time, message
FROM located
