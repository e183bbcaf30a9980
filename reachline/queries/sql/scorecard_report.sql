-- uses: training_set
WITH predicted AS (SELECT label, CAST(@scorecard(t) > 0.5 AS INTEGER) AS prediction FROM training_set t),
counts AS (
    SELECT l, (SELECT count(*) FROM predicted WHERE label = l AND prediction = l) AS correct,
           (SELECT count(*) FROM predicted WHERE prediction = l) AS guessed,
           (SELECT count(*) FROM predicted WHERE label = l) AS support
    FROM (VALUES (0), (1)) v(l)
), per_label AS (
    SELECT *, correct / greatest(guessed, 1) AS p, correct / greatest(support, 1) AS r,
           CASE WHEN correct = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f,
           support / greatest(sum(support) OVER (), 1) AS w
    FROM counts
)
SELECT CAST(l AS VARCHAR) AS item, p AS precision_score, r AS recall_score, f AS f1_score, support FROM per_label
UNION ALL SELECT 'accuracy', sum(r * w), sum(r * w), sum(r * w), CAST(sum(support) AS BIGINT) FROM per_label
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), CAST(sum(support) AS BIGINT) FROM per_label
UNION ALL SELECT 'weighted avg', sum(p * w), sum(r * w), sum(f * w), CAST(sum(support) AS BIGINT) FROM per_label
