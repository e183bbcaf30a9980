CAST(coalesce((2026 - year($value)) * 12 + 3 - month($value), 300) AS INTEGER)
