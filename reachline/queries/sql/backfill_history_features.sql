-- uses: flagged_attempts
WITH seen AS (
    SELECT *, epoch_us(midnight) - epoch_us(attempt_ts) AS age
    FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) d(midnight)
    JOIN flagged_attempts ON attempt_ts >= midnight - INTERVAL 6 MONTH AND attempt_ts < midnight
), totals AS (
    SELECT CAST(midnight AS DATE) AS as_of, customer_id, phone, count(*) AS n_attempts,
           count(*) FILTER (is_direct) AS n_direct, count(*) FILTER (is_indirect) AS n_indirect,
           count(*) FILTER (is_sms) AS n_sms, count(*) FILTER (is_no_contact) AS n_no_contact,
           count(*) FILTER (is_failure) AS n_failure,
           min(age) FILTER (is_direct) AS direct, min(age) FILTER (is_indirect) AS indirect,
           min(age) FILTER (is_failure) AS failure, min(age) FILTER (is_sms) AS sms,
           min(age) FILTER (is_no_contact) AS no_contact
    FROM seen GROUP BY 1, 2, 3
)
SELECT as_of, customer_id, phone, n_attempts, n_direct, n_indirect, n_sms, n_no_contact, n_failure,
       @days(direct) AS days_since_direct, @days(indirect) AS days_since_indirect,
       @days(failure) AS days_since_failure, @days(sms) AS days_since_sms, @days(no_contact) AS days_since_no_contact,
       n_direct / n_attempts AS ratio_direct, n_indirect / n_attempts AS ratio_indirect,
       n_failure / n_attempts AS ratio_failure
FROM totals
