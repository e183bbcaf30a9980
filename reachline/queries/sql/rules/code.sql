upper(@stripped($value))
