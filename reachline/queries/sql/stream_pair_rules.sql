-- uses: pair_rule_stats, pair_totals
SELECT customer_id, phone, n_attempts, r.* EXCLUDE (customer_id, phone)
FROM pair_rule_stats r JOIN (SELECT customer_id AS c, phone AS p, n_attempts FROM pair_totals)
ON customer_id = c AND phone IS NOT DISTINCT FROM p
