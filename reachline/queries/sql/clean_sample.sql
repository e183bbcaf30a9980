SELECT *, attempt_id = min(attempt_id) OVER (
           PARTITION BY customer_id, phone, attempt_ts, resultado_gestion, resultado, agente, observacion) AS is_first
FROM (
    SELECT *, @customer_id(dni) AS customer_id, @phone(telefono) AS phone, @timestamp(fecha_de_gestion) AS attempt_ts,
           @code(resultado_gestion) AS detail, @code(resultado) AS outcome
    FROM attempt_sample
)
