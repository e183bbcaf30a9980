SELECT * FROM attempt_feed QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY change_id DESC) = 1
