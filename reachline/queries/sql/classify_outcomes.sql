-- uses: flagged_attempts
SELECT outcome, detail, count(*) AS n_attempts, CAST(is_direct AS INTEGER) AS is_direct,
       CAST(is_indirect AS INTEGER) AS is_indirect, CAST(is_sms AS INTEGER) AS is_sms,
       CAST(is_no_contact AS INTEGER) AS is_no_contact, CAST(is_failure AS INTEGER) AS is_failure,
       CAST(is_critical AS INTEGER) AS is_critical
FROM flagged_attempts GROUP BY ALL
