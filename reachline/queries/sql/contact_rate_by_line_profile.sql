-- uses: scoring_features
SELECT coalesce(kind, 'all') AS line_type, coalesce(state, 'all') AS line_state, coalesce(band, 'all') AS age_band,
       count(*) AS n_pairs, count(*) FILTER (n > 0) AS n_dialled, CAST(sum(n) AS BIGINT) AS n_attempts,
       CAST(sum(direct) AS BIGINT) AS n_direct, sum(direct) / greatest(sum(n), 1) AS direct_rate
FROM (
    SELECT @verdict(f) AS kind, CASE f.line_active WHEN 1 THEN 'active' ELSE 'inactive' END AS state,
           CASE WHEN activated_on IS NULL THEN 'unknown' WHEN f.line_age_months <= 24 THEN 'up_to_24'
                WHEN f.line_age_months <= 60 THEN '25_to_60' ELSE 'over_60' END AS band,
           n_attempts AS n, n_direct AS direct
    FROM scoring_features f JOIN candidate_universe USING (customer_id, phone)
)
GROUP BY CUBE (kind, state, band) HAVING count(*) > 0
