-- uses: history
SELECT attempt_id, @customer_id(dni) AS customer_id, @phone(telefono) AS phone,
       @timestamp(fecha_de_gestion) AS attempt_ts, @code(resultado_gestion) AS detail, @code(resultado) AS outcome
FROM history
