-- uses: flagged_attempts
WITH kinds AS (
    SELECT *, CASE WHEN is_direct THEN 'direct' WHEN is_indirect THEN 'indirect' WHEN is_critical THEN 'critical'
                   WHEN is_failure THEN 'failure' WHEN is_sms THEN 'sms' ELSE 'other' END AS to_kind
    FROM flagged_attempts WHERE attempt_ts IS NOT NULL AND is_valid
), steps AS (
    SELECT lag(to_kind) OVER w AS from_kind, to_kind,
           (epoch_us(attempt_ts) - epoch_us(lag(attempt_ts) OVER w)) // 1000000 AS gap
    FROM kinds WINDOW w AS (PARTITION BY customer_id, phone ORDER BY attempt_ts, attempt_id)
)
SELECT from_kind, to_kind, count(*) AS n_transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_kind) AS share,
       (list(gap ORDER BY gap))[(count(*) + 1) // 2] AS median_gap_seconds
FROM steps WHERE from_kind IS NOT NULL GROUP BY from_kind, to_kind
