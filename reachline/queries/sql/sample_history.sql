SELECT * FROM attempt_sample
