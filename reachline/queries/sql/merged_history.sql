-- uses: corrected_history
SELECT * FROM corrected_history WHERE @timestamp(fecha_de_gestion) >= TIMESTAMP '2025-09-17 12:00:00'
