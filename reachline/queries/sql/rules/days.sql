CAST(coalesce(floor($value / 86400e6), 9999) AS BIGINT)
