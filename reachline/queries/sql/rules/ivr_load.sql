SELECT @padded(customer_id) AS dni,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY @scorecard(c) DESC, phone) AS INTEGER) AS slot,
       phone, @scorecard(c) AS probability,
       'IVR_KPI,' || phone || ',documento=' || @padded(customer_id) || ',,9999' AS load_line
FROM (SELECT *, 0 AS n_direct FROM $value) c
QUALIFY slot <= 2
