WITH raw AS (
    SELECT 'attempts' AS source_table, dni, telefono, @timestamp(fecha_de_gestion) IS NULL AS undated FROM attempts
    UNION ALL SELECT 'attempt_sample', dni, telefono, @timestamp(fecha_de_gestion) IS NULL FROM attempt_sample
    UNION ALL SELECT 'activations', dni, telefono, @timestamp(fecha_act) IS NULL FROM activations
    UNION ALL SELECT 'line_status', dni, telefono, false FROM line_status
    UNION ALL SELECT 'blacklist', dni, telefono, false FROM blacklist
), keyed AS (
    SELECT *, @customer_id(dni) AS customer_id, @phone(telefono) AS phone FROM raw
)
SELECT source_table, count(customer_id) AS n_rows,
       count(DISTINCT customer_id || coalesce(':' || phone, '')) AS n_pairs,
       count(*) FILTER (customer_id = 0) AS n_unknown_id,
       count(*) FILTER (telefono != phone) AS n_phone_changed,
       count(customer_id) FILTER (NOT @valid(k)) AS n_invalid_phone,
       count(*) FILTER (undated) AS n_undated
FROM (VALUES ('attempts'), ('attempt_sample'), ('activations'), ('line_status'), ('blacklist')) t(source_table)
LEFT JOIN keyed k USING (source_table)
GROUP BY source_table
