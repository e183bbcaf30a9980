-- uses: flagged_attempts
SELECT @verdict(a) AS line_type, CAST(isodow(attempt_ts) AS INTEGER) AS day_of_week,
       CAST(hour(attempt_ts) AS INTEGER) AS hour_of_day, count(*) AS n_attempts,
       count(*) FILTER (is_direct) AS n_direct, count(*) FILTER (is_direct) / count(*) AS direct_rate
FROM flagged_attempts a WHERE attempt_ts IS NOT NULL AND is_valid AND NOT is_sms GROUP BY 1, 2, 3
