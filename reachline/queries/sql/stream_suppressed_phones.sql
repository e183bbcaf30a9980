-- uses: flagged_attempts
SELECT phone, detail FROM flagged_attempts WHERE is_critical AND phone IS NOT NULL
GROUP BY phone, detail HAVING count(*) >= 3
