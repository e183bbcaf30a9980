-- uses: flagged_attempts
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY customer_id, phone ORDER BY attempt_ts, attempt_id) AS INTEGER)
              AS attempt_no
    FROM flagged_attempts WHERE attempt_ts IS NOT NULL AND is_valid AND customer_id > 0
), until_reached AS (
    SELECT * FROM numbered
    QUALIFY attempt_no <= coalesce(min(attempt_no) FILTER (is_direct) OVER (PARTITION BY customer_id, phone), attempt_no)
), steps AS (
    SELECT attempt_no, count(*) AS n_pairs, count(*) FILTER (is_direct) AS n_reached, n_reached / n_pairs AS reach_rate
    FROM until_reached GROUP BY attempt_no
)
SELECT *, 1 - product(1 - reach_rate) OVER (ORDER BY attempt_no) AS cumulative_reach FROM steps
