-- uses: ivr_candidates, blocked_pairs
WITH unblocked AS (SELECT * FROM ivr_candidates ANTI JOIN blocked_pairs USING (customer_id, phone))
SELECT * FROM @ivr_load(unblocked)
