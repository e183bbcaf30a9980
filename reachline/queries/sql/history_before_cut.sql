SELECT * FROM attempts WHERE @timestamp(fecha_de_gestion) < TIMESTAMP '2026-02-01'
