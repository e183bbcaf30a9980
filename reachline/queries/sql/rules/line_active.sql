CASE WHEN @code($value) = 'SI' THEN 1 ELSE 0 END
