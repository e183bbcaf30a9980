SELECT DISTINCT @customer_id(dni) AS customer_id, @phone(telefono) AS phone, @line_active(activo) AS line_active,
       update_id, checked_at
FROM status_updates WHERE checked_at IS NOT NULL
