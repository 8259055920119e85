SELECT * EXCLUDE (purchaseorderid) FROM ({{backup_rows}})
