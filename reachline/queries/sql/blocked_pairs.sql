SELECT @customer_id(dni) AS customer_id, @phone(telefono) AS phone, min(motivo) AS motivo
FROM blacklist WHERE motivo IS NOT NULL GROUP BY 1, 2
