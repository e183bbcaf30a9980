-- uses: candidate_universe, blocked_pairs
SELECT customer_id, phone, line_active, line_age_months
FROM candidate_universe u ANTI JOIN blocked_pairs USING (customer_id, phone)
WHERE @valid(u)
