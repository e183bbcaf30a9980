SELECT attempt_id, nullif(dni, '') AS dni, nullif(telefono, '') AS telefono,
       nullif(resultado_gestion, '') AS resultado_gestion, fecha_de_gestion, nullif(resultado, '') AS resultado
FROM attempts WHERE @timestamp(fecha_de_gestion) >= TIMESTAMP '2025-09-10 12:00:00'
