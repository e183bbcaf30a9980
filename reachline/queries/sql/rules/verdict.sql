CASE WHEN $value.phone IS NULL OR $value.phone = '' THEN 'missing'
     WHEN $value.phone = CAST($value.customer_id AS VARCHAR) THEN 'self_number'
     WHEN length($value.phone) NOT IN (8, 9) THEN 'bad_length'
     WHEN length($value.phone) = 9 AND $value.phone LIKE '9%' THEN 'mobile'
     WHEN length($value.phone) = 8 AND $value.phone LIKE '1%' AND $value.phone NOT LIKE '11%' THEN 'capital'
     -- Peru's area codes outside Lima
     WHEN length($value.phone) = 8 AND left($value.phone, 2) IN (
              '41', '42', '43', '44', '51', '52', '53', '54', '56', '61', '62', '63',
              '64', '65', '66', '67', '72', '73', '74', '76', '82', '83', '84')
         THEN 'regional'
     ELSE 'bad_prefix' END
