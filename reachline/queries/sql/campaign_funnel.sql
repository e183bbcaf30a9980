-- uses: pair_states, ivr_candidates
WITH left_at AS (
    SELECT 'ranking' AS job, 1 AS stage_no, customer_id FROM pair_states
    UNION ALL SELECT 'ranking', 2, customer_id FROM pair_states p WHERE @verdict(p) != 'self_number'
    UNION ALL SELECT 'ranking', 3, customer_id FROM pair_states p WHERE @valid(p)
    UNION ALL SELECT 'ranking', 4, customer_id FROM pair_states WHERE dialer_state IN ('kept', 'discarded')
    UNION ALL SELECT 'ranking', 5, customer_id FROM pair_states WHERE dialer_state = 'kept'
    UNION ALL SELECT 'ranking', 6, customer_id FROM pair_states WHERE dialer_state = 'kept'
        QUALIFY row_number() OVER (PARTITION BY customer_id) <= 3
    UNION ALL SELECT 'ivr', 1, customer_id FROM master_variants
    UNION ALL SELECT 'ivr', 2, customer_id FROM master_variants v WHERE @verdict(v) != 'self_number'
    UNION ALL SELECT 'ivr', 3, customer_id FROM master_variants v WHERE @valid(v)
    UNION ALL SELECT 'ivr', 4, customer_id FROM ivr_candidates
    UNION ALL SELECT 'ivr', 5, customer_id FROM ivr_candidates QUALIFY row_number() OVER (PARTITION BY customer_id) <= 2
)
SELECT job, stage, stage_no, count(customer_id) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (customer_id = 0) AS n_unknown_id
FROM (VALUES ('ranking', 'universe', 1), ('ranking', 'not_self', 2), ('ranking', 'valid', 3),
             ('ranking', 'not_blocked', 4), ('ranking', 'not_discarded', 5), ('ranking', 'selected', 6),
             ('ivr', 'universe', 1), ('ivr', 'not_self', 2), ('ivr', 'valid', 3), ('ivr', 'not_suppressed', 4),
             ('ivr', 'selected', 5)) s(job, stage, stage_no)
LEFT JOIN left_at USING (job, stage_no)
GROUP BY job, stage, stage_no
