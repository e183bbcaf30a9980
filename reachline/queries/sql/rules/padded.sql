printf('%08d', $value)
