-- uses: rank_phones_scorecard
SELECT @padded(customer_id) AS dni, coalesce(max(phone) FILTER (phone_rank = 1), '') AS telefono_1,
       coalesce(max(phone) FILTER (phone_rank = 2), '') AS telefono_2,
       coalesce(max(phone) FILTER (phone_rank = 3), '') AS telefono_3
FROM rank_phones_scorecard GROUP BY customer_id
