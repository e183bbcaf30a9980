-- uses: flagged_attempts
SELECT customer_id, phone, count(*) AS n_attempts,
       count(*) FILTER (is_direct) AS n_direct, count(*) FILTER (is_indirect) AS n_indirect,
       count(*) FILTER (is_sms) AS n_sms, count(*) FILTER (is_no_contact) AS n_no_contact,
       count(*) FILTER (is_failure) AS n_failure, count(*) FILTER (is_critical) AS n_critical,
       max(attempt_ts) FILTER (is_direct) AS last_direct_ts, max(attempt_ts) FILTER (is_indirect) AS last_indirect_ts,
       max(attempt_ts) FILTER (is_sms) AS last_sms_ts, max(attempt_ts) FILTER (is_no_contact) AS last_no_contact_ts,
       max(attempt_ts) FILTER (is_failure) AS last_failure_ts
FROM flagged_attempts GROUP BY customer_id, phone
