-- uses: flagged_attempts
SELECT *, n_direct / n_attempts AS direct_rate, sum(n_direct) OVER week / sum(n_attempts) OVER week AS direct_rate_7d
FROM (
    SELECT CAST(attempt_ts AS DATE) AS attempt_day, count(*) AS n_attempts, count(DISTINCT customer_id) AS n_customers,
           count(*) FILTER (is_direct) AS n_direct, count(*) FILTER (is_indirect) AS n_indirect,
           count(*) FILTER (is_failure) AS n_failure
    FROM flagged_attempts WHERE attempt_ts IS NOT NULL GROUP BY 1
)
WINDOW week AS (ORDER BY attempt_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
