SELECT input_name, 'ok' AS state, 'Parquet' AS kind, '' AS absent_columns, n_rows, n_with_value
FROM (
    SELECT 'history' AS input_name, count(*) AS n_rows, count(fecha_de_gestion) AS n_with_value FROM attempts
    UNION ALL SELECT 'sample', count(*), count(fecha_de_gestion) FROM attempt_sample
    UNION ALL SELECT 'line_status', count(*), count(activo) FROM line_status
    UNION ALL SELECT 'activations', count(*), count(fecha_act) FROM activations
    UNION ALL SELECT 'blacklist', count(*), count(motivo) FROM blacklist
)
