WITH moved AS (
    SELECT metric, value_before,
           (SELECT count(*) FROM ({{remediate_dry_run}}))
           * CASE metric WHEN 'finalized_lines' THEN -1 WHEN 'null_flag_lines' THEN 0 WHEN 'zero_rows' THEN 0 ELSE 1 END
               AS difference
    FROM ({{before_after_report}}))
SELECT metric, value_before, value_before + difference AS value_after, difference FROM moved
