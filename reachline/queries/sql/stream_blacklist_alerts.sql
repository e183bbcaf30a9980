-- uses: clean_attempts, blocked_pairs
SELECT attempt_id, customer_id, phone, attempt_ts, motivo
FROM clean_attempts JOIN blocked_pairs USING (customer_id, phone)
