-- uses: training_set
WITH levels AS (
    SELECT @scorecard(t) AS cutoff, sum(label) AS good, sum(1 - label) AS bad FROM training_set t GROUP BY 1
), curve AS (
    SELECT *, sum(good) OVER down AS tp, sum(bad) OVER down AS fp, sum(good) OVER () AS p, sum(bad) OVER () AS n
    FROM levels WINDOW down AS (ORDER BY cutoff DESC)
)
SELECT cutoff, CAST(tp + fp AS BIGINT) AS n_selected, CAST(tp AS BIGINT) AS n_positive, tp / (tp + fp) AS contact_rate,
       tp / greatest(p, 1) AS true_positive_rate, fp / greatest(n, 1) AS false_positive_rate,
       sum(good * (n - fp + bad / 2)) OVER () / nullif(p * n, 0) AS auc
FROM curve
