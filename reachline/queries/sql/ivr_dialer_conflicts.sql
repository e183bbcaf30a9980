-- uses: pair_states, repeat_failure_phones
SELECT customer_id, phone, dialer_state, CASE WHEN n_failures IS NULL THEN 'kept' ELSE 'suppressed' END AS ivr_state
FROM pair_states LEFT JOIN repeat_failure_phones USING (phone)
WHERE (in_status OR in_activations) AND dialer_state != 'invalid' AND (dialer_state = 'kept') != (n_failures IS NULL)
