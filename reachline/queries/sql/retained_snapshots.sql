-- uses: clean_attempts
SELECT clock, true AS in_force, count(attempt_ts) AS n_rows,
       min(attempt_ts) AS first_attempt_ts, max(attempt_ts) AS last_attempt_ts
FROM (VALUES (TIMESTAMP '2026-03-10 12:00:00'), (TIMESTAMP '2026-03-17 12:00:00')) AS runs(clock)
LEFT JOIN clean_attempts ON attempt_ts >= clock - INTERVAL 6 MONTHS
GROUP BY clock
-- The later run replaces the earlier one only if some attempt has aged out.
QUALIFY row_number() OVER (ORDER BY n_rows, clock) = 1
