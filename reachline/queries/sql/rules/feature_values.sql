UNPIVOT (SELECT CAST(COLUMNS('^(line_|n_|days_since_|ratio_)') AS DOUBLE) FROM $value)
ON COLUMNS(*) INTO NAME feature VALUE v
