-- uses: pair_totals
SELECT customer_id, phone, n_attempts, n_direct, n_indirect, n_sms, n_no_contact, n_failure,
       @days(direct) AS days_since_direct, @days(indirect) AS days_since_indirect,
       @days(failure) AS days_since_failure, @days(sms) AS days_since_sms, @days(no_contact) AS days_since_no_contact,
       n_direct / n_attempts AS ratio_direct, n_indirect / n_attempts AS ratio_indirect,
       n_failure / n_attempts AS ratio_failure
FROM (
    SELECT *, t - epoch_us(last_direct_ts) AS direct, t - epoch_us(last_indirect_ts) AS indirect,
           t - epoch_us(last_failure_ts) AS failure, t - epoch_us(last_sms_ts) AS sms,
           t - epoch_us(last_no_contact_ts) AS no_contact
    FROM (SELECT *, (SELECT epoch_us(date_trunc('day', max(attempt_ts))) FROM clean_attempts) AS t FROM pair_totals)
)
