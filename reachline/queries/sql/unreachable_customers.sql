-- uses: pair_states
SELECT customer_id, count(*) AS n_pairs, count(*) FILTER (dialer_state = 'invalid') AS n_invalid,
       count(*) FILTER (dialer_state = 'blocked') AS n_blocked,
       count(*) FILTER (dialer_state = 'discarded') AS n_discarded, max(last_attempt_ts) AS last_attempt_ts
FROM pair_states GROUP BY customer_id HAVING NOT bool_or(dialer_state = 'kept')
