-- uses: flagged_attempts, blocked_pairs
WITH dialled AS (
    SELECT * FROM flagged_attempts ANTI JOIN blocked_pairs USING (customer_id, phone)
    WHERE is_valid AND attempt_ts IS NOT NULL
), days AS (
    SELECT DISTINCT customer_id, phone, CAST(attempt_ts AS DATE) + CAST(unnest(range(1, 190)) AS INT) AS day
    FROM dialled WHERE is_critical
), lookbacks AS (
    SELECT customer_id, phone, day,
           count(*) FILTER (is_critical AND attempt_ts >= day - INTERVAL 6 MONTH AND attempt_ts < day) AS n_critical,
           count(*) FILTER ((is_direct OR is_indirect) AND attempt_ts >= day - INTERVAL 6 MONTH AND attempt_ts < day)
               AS n_successes,
           count(*) FILTER (CAST(attempt_ts AS DATE) = day) AS n_that_day
    FROM days JOIN dialled USING (customer_id, phone) GROUP BY ALL
), runs AS (
    SELECT customer_id, phone, min(day) AS discarded_from, max(day) + 1 AS day, sum(n_that_day) AS n_attempts
    FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id, phone ORDER BY day) AS INT) AS run
        FROM lookbacks WHERE n_critical >= 3 AND n_successes = 0
    )
    GROUP BY customer_id, phone, run
)
SELECT customer_id, phone, discarded_from, day AS returns_on,
       if(n_successes > 0, 'success', 'expiry') AS return_reason, CAST(n_attempts AS BIGINT) AS n_attempts
FROM runs JOIN lookbacks USING (customer_id, phone, day)
