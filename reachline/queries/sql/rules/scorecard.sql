CAST(4 * $value.line_active + 2 * CAST($value.line_age_months <= 24 AS INTEGER) + CAST($value.n_direct > 0 AS INTEGER)
     AS DOUBLE) / 8
