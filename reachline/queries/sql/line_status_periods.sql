-- uses: clean_checks
WITH moments AS (
    SELECT * FROM clean_checks
    QUALIFY row_number() OVER (PARTITION BY customer_id, phone, checked_at ORDER BY update_id DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, phone ORDER BY checked_at)
              - row_number() OVER (PARTITION BY customer_id, phone, line_active ORDER BY checked_at) AS run
    FROM moments
)
SELECT customer_id, phone, min(checked_at) AS valid_from,
       lead(min(checked_at)) OVER (PARTITION BY customer_id, phone ORDER BY min(checked_at)) AS valid_to,
       line_active, count(*) AS n_checks
FROM runs GROUP BY customer_id, phone, line_active, run
