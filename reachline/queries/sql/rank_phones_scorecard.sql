-- uses: scoring_features, pair_rule_stats
SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, last_success_ts DESC NULLS LAST, phone)
               AS INTEGER) AS phone_rank
FROM (
    SELECT customer_id, phone, @scorecard(f) AS probability, @scorecard(f) + coalesce(bonus, 0) AS score, last_success_ts
    FROM scoring_features f LEFT JOIN pair_rule_stats USING (customer_id, phone)
    WHERE meets_discard_rule IS NOT TRUE
)
