CASE WHEN @stripped($value) LIKE '0000%' THEN NULL
     WHEN regexp_full_match(@stripped($value), '\d{4}-\d\d')
         THEN try_cast(@stripped($value) || '-01' AS TIMESTAMP)
     WHEN regexp_full_match(@stripped($value), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
         THEN try_cast(@stripped($value) AS TIMESTAMP) END
