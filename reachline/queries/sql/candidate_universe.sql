-- uses: clean_attempts, clean_status, clean_activations
WITH s AS (SELECT customer_id, phone, max(line_active) AS line_active FROM clean_status GROUP BY ALL),
a AS (SELECT customer_id, phone, max(activated_on) AS activated_on FROM clean_activations GROUP BY ALL),
h AS (SELECT DISTINCT customer_id, phone FROM clean_attempts),
p AS (SELECT customer_id, phone FROM s UNION SELECT customer_id, phone FROM a UNION SELECT customer_id, phone FROM h)
SELECT p.customer_id, p.phone, s.customer_id IS NOT NULL AS in_status, a.customer_id IS NOT NULL AS in_activations,
       h.customer_id IS NOT NULL AS in_history, coalesce(line_active, 0) AS line_active, activated_on,
       @line_age(activated_on) AS line_age_months
FROM p
LEFT JOIN s ON p.customer_id = s.customer_id AND p.phone IS NOT DISTINCT FROM s.phone
LEFT JOIN a ON p.customer_id = a.customer_id AND p.phone IS NOT DISTINCT FROM a.phone
LEFT JOIN h ON p.customer_id = h.customer_id AND p.phone IS NOT DISTINCT FROM h.phone
