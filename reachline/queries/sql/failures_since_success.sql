-- uses: eligible_pairs, pair_rule_stats
SELECT customer_id, phone, last_success_ts, bonus, count(*) AS n_attempts_since,
       count(*) FILTER (is_critical) AS n_critical_since,
       (list(attempt_ts ORDER BY attempt_ts) FILTER (is_critical))[3] AS third_critical_ts
FROM eligible_pairs JOIN pair_rule_stats USING (customer_id, phone) JOIN flagged_attempts USING (customer_id, phone)
WHERE attempt_ts > last_success_ts
GROUP BY customer_id, phone, last_success_ts, bonus HAVING n_critical_since >= 3
