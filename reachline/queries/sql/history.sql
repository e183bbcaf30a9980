SELECT attempt_id, dni, telefono, resultado_gestion, fecha_de_gestion, resultado FROM attempts
