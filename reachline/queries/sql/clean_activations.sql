SELECT @customer_id(dni) AS customer_id, @phone(telefono) AS phone, fecha_act,
       CAST(@timestamp(fecha_act) AS DATE) AS activated_on
FROM activations
