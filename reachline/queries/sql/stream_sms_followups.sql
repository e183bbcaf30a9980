-- uses: flagged_attempts
SELECT s.attempt_id AS sms_id, d.attempt_id AS contact_id, customer_id, s.attempt_ts AS sms_ts,
       d.attempt_ts AS contact_ts, coalesce(s.phone = d.phone, false) AS same_phone
FROM flagged_attempts s JOIN flagged_attempts d USING (customer_id)
WHERE s.is_sms AND d.is_direct AND customer_id > 0
  AND d.attempt_ts > s.attempt_ts AND d.attempt_ts <= s.attempt_ts + INTERVAL 72 HOUR
