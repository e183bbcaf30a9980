-- uses: validate_phones
WITH holders AS (
    SELECT phone, count(*) AS n_holders, min(customer_id) AS holder
    FROM validate_phones WHERE is_valid AND customer_id > 0 GROUP BY phone
)
SELECT * REPLACE (if(id_source = 'recovered', holder::VARCHAR, dni) AS dni)
FROM (
    SELECT history.*, holder, CASE
        WHEN customer_id > 0 THEN 'given' WHEN n_holders = 1 THEN 'recovered' WHEN n_holders > 1 THEN 'ambiguous'
        ELSE 'no_holder' END AS id_source
    FROM history JOIN clean_attempts USING (attempt_id) LEFT JOIN holders USING (phone)
)
