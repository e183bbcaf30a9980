-- uses: flagged_attempts, dedupe_attempts
SELECT date_trunc('hour', attempt_ts) AS hour_start, count(*) AS n_attempts, count(*) FILTER (is_direct) AS n_direct,
       count(*) FILTER (is_indirect) AS n_indirect, count(*) FILTER (is_failure) AS n_failure,
       count(*) FILTER (is_critical) AS n_critical, count(*) FILTER (is_direct) / count(*) AS direct_rate
FROM flagged_attempts SEMI JOIN dedupe_attempts USING (attempt_id)
WHERE attempt_ts IS NOT NULL GROUP BY 1
