-- uses: rank_phones_scorecard
SELECT @padded(customer_id) AS dni, phone, score, f.* EXCLUDE (customer_id, phone),
       coalesce(n_critical, 0) AS n_critical, last_attempt_ts, r.last_success_ts, last_success_outcome, phone_rank
FROM rank_phones_scorecard r
JOIN scoring_features f USING (customer_id, phone)
LEFT JOIN pair_rule_stats USING (customer_id, phone)
