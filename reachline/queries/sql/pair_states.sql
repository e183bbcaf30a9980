-- uses: candidate_universe, blocked_pairs, pair_rule_stats
SELECT u.*, r.last_attempt_ts,
       CASE WHEN NOT @valid(u) THEN 'invalid' WHEN b.motivo IS NOT NULL THEN 'blocked'
            WHEN meets_discard_rule THEN 'discarded' ELSE 'kept' END AS dialer_state
FROM candidate_universe u
LEFT JOIN blocked_pairs b ON u.customer_id = b.customer_id AND u.phone = b.phone
LEFT JOIN pair_rule_stats r ON u.customer_id = r.customer_id AND u.phone IS NOT DISTINCT FROM r.phone
