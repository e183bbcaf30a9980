-- uses: training_set, scoring_features
WITH sides AS (
    SELECT *, 1 AS trained FROM @feature_values(training_set)
    UNION ALL SELECT *, 0 FROM @feature_values(scoring_features)
), gaps AS (
    SELECT *, sum(trained) OVER up_to / nullif(sum(trained) OVER whole, 0)
              - sum(1 - trained) OVER up_to / nullif(sum(1 - trained) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, avg(v) FILTER (trained = 1) AS train_mean, avg(v) FILTER (trained = 0) AS scoring_mean,
       max(abs(gap)) AS max_gap
FROM unnest(['line_active', 'line_age_months', 'n_attempts', 'n_direct', 'n_indirect', 'n_sms', 'n_no_contact',
             'n_failure', 'days_since_direct', 'days_since_indirect', 'days_since_failure', 'days_since_sms',
             'days_since_no_contact', 'ratio_direct', 'ratio_indirect', 'ratio_failure']) f(feature)
LEFT JOIN gaps USING (feature)
GROUP BY feature
