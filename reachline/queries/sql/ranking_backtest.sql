-- uses: flagged_attempts
WITH later AS (
    SELECT customer_id, phone, count(*) AS n, count(*) FILTER (is_direct) AS direct
    FROM flagged_attempts WHERE attempt_ts >= TIMESTAMP '2026-02-01' GROUP BY ALL
)
SELECT least(phone_rank, 4) AS slot, count(*) AS n_pairs, count(n) AS n_dialled,
       count(*) FILTER (direct > 0) AS n_reached, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_attempts,
       CAST(coalesce(sum(direct), 0) AS BIGINT) AS n_direct, coalesce(sum(direct) / sum(n), 0) AS direct_rate
FROM @rank_phones_scorecard[history_before_cut] LEFT JOIN later USING (customer_id, phone)
GROUP BY 1
