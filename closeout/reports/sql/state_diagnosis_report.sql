SELECT 'linked_finalized_' || coalesce(finalized::VARCHAR, 'null') AS finding, count(*) AS row_count
FROM ({{lines_in_context}})
WHERE inventory_quantity = 0
GROUP BY finalized
UNION ALL SELECT 'orphan_zero_rows', count(*) FROM ({{orphan_zero_inventory}})
UNION ALL SELECT 'incomplete_finalizations', count(*) FROM ({{incomplete_finalizations}})
UNION ALL SELECT 'properly_finalized', count(*) FROM ({{properly_finalized_lines}})
