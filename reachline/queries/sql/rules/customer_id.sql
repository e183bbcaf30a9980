coalesce(
    CASE WHEN regexp_full_match(@stripped($value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(trunc(try_cast(@stripped($value) AS DECIMAL(38, 18))) AS BIGINT) END,
    0)
