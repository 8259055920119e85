SELECT unnest(CASE WHEN is_after THEN ['finalized'] ELSE ['initial', 'restored'] END) AS stage,
       finalized_lines, linked_lines, inventory_rows, counter_sum,
       CASE WHEN is_after THEN (SELECT count(DISTINCT (table_name, row_id)) FROM ({{finalize_change_audit}}))
            ELSE 0 END AS changed_rows
FROM ({{table_sizes}})
