-- uses: training_rows
WITH collapsed AS (
    SELECT s.* FROM clean_sample s
    LEFT JOIN master_variants v ON s.customer_id = v.customer_id AND s.phone IS NOT DISTINCT FROM v.phone
    WHERE is_first
), left_at AS (
    SELECT 1 AS stage_no, customer_id, outcome FROM clean_sample
    UNION ALL SELECT 2, s.customer_id, outcome FROM clean_sample s
        LEFT JOIN clean_status l ON s.customer_id = l.customer_id AND s.phone IS NOT DISTINCT FROM l.phone
        LEFT JOIN clean_activations a ON s.customer_id = a.customer_id AND s.phone IS NOT DISTINCT FROM a.phone
    UNION ALL SELECT 3, customer_id, outcome FROM collapsed
    UNION ALL SELECT 4, customer_id, outcome FROM collapsed c WHERE @verdict(c) != 'self_number'
    UNION ALL SELECT 5, customer_id, outcome FROM collapsed c WHERE @valid(c)
    UNION ALL SELECT 6, customer_id, outcome FROM training_rows
)
SELECT stage, stage_no, count(customer_id) AS n_rows, count(*) FILTER (outcome = 'CONTACTO DIRECTO') AS n_direct,
       count(*) FILTER (customer_id = 0) AS n_unknown_id
FROM (VALUES ('sample', 1), ('merged', 2), ('distinct', 3), ('not_self', 4), ('valid', 5), ('not_blocked', 6))
     s(stage, stage_no)
LEFT JOIN left_at USING (stage_no)
GROUP BY stage, stage_no
