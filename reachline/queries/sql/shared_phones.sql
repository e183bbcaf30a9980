-- uses: validate_phones, pair_totals, repeat_failure_phones
SELECT phone, count(*) AS n_customers, count(*) FILTER (n_direct > 0) AS n_reached,
       first(customer_id ORDER BY n_direct DESC, customer_id) FILTER (n_direct > 0) AS likely_owner,
       phone IN (SELECT phone FROM repeat_failure_phones) AS is_suppressed
FROM validate_phones LEFT JOIN pair_totals USING (customer_id, phone)
WHERE is_valid AND customer_id > 0 GROUP BY phone HAVING count(*) >= 2
