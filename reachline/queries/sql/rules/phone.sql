regexp_replace(regexp_replace($value, '\.0$', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
