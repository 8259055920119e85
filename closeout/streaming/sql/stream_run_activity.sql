WITH run AS (
    SELECT min(stamp)::DATE AS run_date, is_committed,
           count(*) FILTER ((message LIKE 'SUCCESS: %' OR message LIKE 'OK: %') AND message NOT LIKE '%remediated')
               AS lines
    FROM ({{log_messages}})
    GROUP BY logfile, is_committed)
SELECT run_date, count(*) AS run_count, count(*) FILTER (is_committed) AS committed_runs,
       coalesce(sum(lines) FILTER (is_committed), 0)::BIGINT AS lines_committed,
       coalesce(sum(lines) FILTER (NOT is_committed), 0)::BIGINT AS lines_discarded
FROM run
WHERE run_date IS NOT NULL
GROUP BY run_date
