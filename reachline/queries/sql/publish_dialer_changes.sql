SELECT @padded(customer_id) AS dni, phone_rank AS slot, o.phone AS old_phone, n.phone AS new_phone,
       CASE WHEN o.phone IS NULL THEN 'added' WHEN n.phone IS NULL THEN 'removed' ELSE 'replaced' END AS change_type
FROM @rank_phones_scorecard[refresh_history] o
FULL JOIN @rank_phones_scorecard[merged_history] n USING (customer_id, phone_rank)
WHERE phone_rank <= 3 AND o.phone IS DISTINCT FROM n.phone
