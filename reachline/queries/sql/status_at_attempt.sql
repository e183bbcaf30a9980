-- uses: flagged_attempts, clean_checks
SELECT attempt_id, a.customer_id, a.phone, attempt_ts, update_id, checked_at, line_active
FROM flagged_attempts a
LEFT JOIN clean_checks c ON a.customer_id = c.customer_id AND a.phone = c.phone AND checked_at <= attempt_ts
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY checked_at DESC, update_id DESC) = 1
