-- uses: candidate_universe
SELECT customer_id, phone, @verdict(u) AS verdict, @valid(u) AS is_valid FROM candidate_universe u
