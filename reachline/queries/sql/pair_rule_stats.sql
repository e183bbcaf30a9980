-- uses: flagged_attempts
SELECT *, CASE last_success_outcome WHEN 'CONTACTO DIRECTO' THEN 100 WHEN 'CONTACTO INDIRECTO' THEN 50 ELSE 0 END AS bonus,
       n_critical >= 3 AND last_success_ts IS NULL AS meets_discard_rule
FROM (
    SELECT customer_id, phone, count(*) FILTER (is_critical) AS n_critical, max(attempt_ts) AS last_attempt_ts,
           max(attempt_ts) FILTER (is_direct OR is_indirect) AS last_success_ts,
           first(outcome ORDER BY attempt_ts DESC NULLS LAST, is_direct DESC) FILTER (is_direct OR is_indirect)
               AS last_success_outcome
    FROM flagged_attempts GROUP BY customer_id, phone
)
