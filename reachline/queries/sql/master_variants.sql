-- uses: clean_status, clean_activations
SELECT DISTINCT coalesce(s.customer_id, a.customer_id) AS customer_id, coalesce(s.phone, a.phone) AS phone,
       activo, fecha_act, coalesce(line_active, 0) AS line_active, @line_age(activated_on) AS line_age_months
FROM clean_status s
FULL JOIN clean_activations a ON s.customer_id = a.customer_id AND s.phone IS NOT DISTINCT FROM a.phone
