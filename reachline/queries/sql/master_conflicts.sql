-- uses: clean_status, clean_activations
WITH s AS (
    SELECT customer_id, phone, count(*) AS n, count(*) FILTER (line_active = 1) AS n_active
    FROM clean_status GROUP BY ALL
), a AS (
    SELECT customer_id, phone, count(DISTINCT activated_on) AS n, min(activated_on) AS first_activated_on,
           max(activated_on) AS last_activated_on
    FROM clean_activations GROUP BY ALL
)
SELECT coalesce(s.customer_id, a.customer_id) AS customer_id, coalesce(s.phone, a.phone) AS phone,
       coalesce(s.n, 0) AS n_status_rows, coalesce(n_active, 0) AS n_active_rows, coalesce(a.n, 0) AS n_dates,
       first_activated_on, last_activated_on
FROM s FULL JOIN a ON s.customer_id = a.customer_id AND s.phone IS NOT DISTINCT FROM a.phone
WHERE (n_active > 0 AND n_active < s.n) OR a.n >= 2
