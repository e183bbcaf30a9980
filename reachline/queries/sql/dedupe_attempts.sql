SELECT min(attempt_id) AS attempt_id, @customer_id(dni) AS customer_id, @phone(telefono) AS phone,
       @timestamp(fecha_de_gestion) AS attempt_ts, resultado_gestion, resultado, count(*) AS n_copies
FROM attempts GROUP BY ALL
