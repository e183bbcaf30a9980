-- uses: eligible_pairs, history_features
SELECT * FROM eligible_pairs JOIN history_features USING (customer_id, phone)
UNION ALL
SELECT *, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0
FROM eligible_pairs ANTI JOIN history_features USING (customer_id, phone)
