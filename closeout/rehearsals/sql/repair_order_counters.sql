SELECT purchaseorderid, ponumber, finalized_lines AS numberoffinalizeditems,
       o.numberoffinalizeditems AS counter_before, verdict = 'COUNT MISMATCH' AS repaired
FROM ({{verify_orders}}) o
