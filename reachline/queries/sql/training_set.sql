-- uses: training_rows
WITH timed AS (
    SELECT r.*, epoch_us(r.attempt_ts) AS t, is_direct, is_indirect, is_sms, is_no_contact, is_failure
    FROM training_rows r JOIN @flagged_attempts[sample_history] f USING (attempt_id)
), totals AS (
    SELECT *, count(*) OVER earlier AS n_attempts,
           count(*) FILTER (is_direct) OVER earlier AS n_direct,
           count(*) FILTER (is_indirect) OVER earlier AS n_indirect,
           count(*) FILTER (is_sms) OVER earlier AS n_sms,
           count(*) FILTER (is_no_contact) OVER earlier AS n_no_contact,
           count(*) FILTER (is_failure) OVER earlier AS n_failure,
           t - max(t) FILTER (is_direct) OVER earlier AS direct,
           t - max(t) FILTER (is_indirect) OVER earlier AS indirect,
           t - max(t) FILTER (is_failure) OVER earlier AS failure,
           t - max(t) FILTER (is_sms) OVER earlier AS sms,
           t - max(t) FILTER (is_no_contact) OVER earlier AS no_contact
    FROM timed
    WINDOW earlier AS (PARTITION BY customer_id, phone ORDER BY t NULLS LAST, attempt_id, line_active, line_age_months
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT attempt_id, customer_id, phone, line_active, line_age_months,
       n_attempts, n_direct, n_indirect, n_sms, n_no_contact, n_failure,
       @days(direct) AS days_since_direct, @days(indirect) AS days_since_indirect,
       @days(failure) AS days_since_failure, @days(sms) AS days_since_sms, @days(no_contact) AS days_since_no_contact,
       n_direct / greatest(n_attempts, 1) AS ratio_direct, n_indirect / greatest(n_attempts, 1) AS ratio_indirect,
       n_failure / greatest(n_attempts, 1) AS ratio_failure, label
FROM totals
