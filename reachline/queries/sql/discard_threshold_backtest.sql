-- uses: flagged_attempts, blocked_pairs
WITH pairs AS (
    SELECT count(*) FILTER (attempt_ts < TIMESTAMP '2026-02-01' AND is_critical) AS critical,
           count(*) FILTER (attempt_ts >= TIMESTAMP '2026-02-01') AS saved,
           count(*) FILTER (attempt_ts >= TIMESTAMP '2026-02-01' AND is_direct) AS lost
    FROM flagged_attempts ANTI JOIN blocked_pairs USING (customer_id, phone)
    WHERE is_valid GROUP BY customer_id, phone
    HAVING count(*) FILTER (attempt_ts < TIMESTAMP '2026-02-01' AND (is_direct OR is_indirect)) = 0
)
SELECT CAST(t AS INTEGER) AS threshold, count(critical) AS n_dropped,
       CAST(coalesce(sum(saved), 0) AS BIGINT) AS n_attempts_saved,
       CAST(coalesce(sum(lost), 0) AS BIGINT) AS n_direct_lost, count(*) FILTER (lost > 0) AS n_pairs_lost
FROM generate_series(1, 10) s(t) LEFT JOIN pairs ON critical >= t
GROUP BY t
