-- uses: clean_sample, master_variants, blocked_pairs
SELECT attempt_id, customer_id, phone, attempt_ts, detail, outcome, activo, fecha_act,
       coalesce(line_active, 0) AS line_active, coalesce(line_age_months, 300) AS line_age_months,
       CASE WHEN outcome = 'CONTACTO DIRECTO' THEN 1 ELSE 0 END AS label
FROM clean_sample s
LEFT JOIN master_variants USING (customer_id, phone)
ANTI JOIN blocked_pairs USING (customer_id, phone)
WHERE is_first AND @valid(s)
