SELECT table_name, row_id,
       max(value) FILTER (column_name = 'ponumber') AS ponumber,
       (max(value) FILTER (column_name = 'numberoffinalizeditems'))::BIGINT AS numberoffinalizeditems,
       (max(value) FILTER (column_name = 'purchaseorderid'))::BIGINT AS purchaseorderid,
       (max(value) FILTER (column_name = 'onorderinventoryitemid'))::BIGINT AS onorderinventoryitemid,
       (max(value) FILTER (column_name = 'finalized'))::INT AS finalized,
       (max(value) FILTER (column_name = 'quantity'))::DECIMAL(18, 4) AS quantity,
       (max(value) FILTER (column_name = 'quantityreceived'))::DECIMAL(18, 4) AS quantityreceived,
       (max(value) FILTER (column_name = 'onorder'))::INT AS onorder,
       max(value) FILTER (column_name = 'dimensionstring') AS dimensionstring
FROM ({{backup_values}})
GROUP BY table_name, row_id
