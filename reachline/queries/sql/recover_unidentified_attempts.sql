-- uses: repaired_history, pair_rule_stats
SELECT repaired.*, id_source, id_source = 'recovered' AND (
           later.bonus != coalesce(earlier.bonus, 0)
           OR later.meets_discard_rule != coalesce(earlier.meets_discard_rule, false)
       ) AS changes_rules
FROM @clean_attempts[repaired_history] repaired
JOIN repaired_history USING (attempt_id)
LEFT JOIN @pair_rule_stats[repaired_history] later USING (customer_id, phone)
LEFT JOIN pair_rule_stats earlier USING (customer_id, phone)
