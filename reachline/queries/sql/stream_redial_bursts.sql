-- uses: flagged_attempts
WITH gaps AS (
    SELECT *, attempt_ts > lag(attempt_ts) OVER (PARTITION BY customer_id, phone ORDER BY attempt_ts)
                           + INTERVAL 30 MINUTE AS starts
    FROM flagged_attempts WHERE attempt_ts IS NOT NULL AND is_valid AND customer_id > 0
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id, phone ORDER BY attempt_ts) AS burst FROM gaps
)
SELECT customer_id, phone, min(attempt_ts) AS first_ts, max(attempt_ts) AS last_ts, count(*) AS n_attempts,
       count(*) FILTER (is_critical) AS n_critical, count(*) FILTER (is_direct) AS n_direct
FROM numbered GROUP BY customer_id, phone, burst HAVING count(*) >= 3
