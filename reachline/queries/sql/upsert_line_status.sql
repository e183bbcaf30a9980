-- uses: clean_status, clean_checks
SELECT customer_id, phone, line_active, update_id, checked_at
FROM (SELECT * FROM clean_checks UNION ALL BY NAME SELECT * FROM clean_status)
QUALIFY row_number() OVER (
    PARTITION BY customer_id, phone ORDER BY checked_at DESC NULLS LAST, update_id DESC, line_active DESC) = 1
