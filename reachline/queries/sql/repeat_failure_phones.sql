-- uses: flagged_attempts
SELECT phone, detail, count(*) AS n_failures
FROM flagged_attempts WHERE is_critical AND phone IS NOT NULL
GROUP BY phone, detail HAVING count(*) >= 3
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY count(*) DESC, detail) = 1
