-- uses: clean_attempts
SELECT *, CASE WHEN NOT @valid(a) THEN 'invalid_phone' WHEN attempt_ts IS NULL THEN 'undated' ELSE 'accepted' END AS route
FROM clean_attempts a
