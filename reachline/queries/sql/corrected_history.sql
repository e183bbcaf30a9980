SELECT attempt_id, dni, telefono, resultado_gestion, fecha_de_gestion, resultado, change_id
FROM (SELECT * FROM attempts UNION ALL BY NAME SELECT * FROM attempt_feed)
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY change_id DESC NULLS LAST) = 1
