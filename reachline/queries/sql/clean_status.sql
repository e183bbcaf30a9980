SELECT @customer_id(dni) AS customer_id, @phone(telefono) AS phone, activo, @line_active(activo) AS line_active
FROM line_status
