-- uses: training_rows
SELECT label, n_rows, n_rows / sum(n_rows) OVER () AS share, n_holdout, n_rows - n_holdout AS n_train,
       sum(n_rows - n_holdout) OVER () / (2 * (n_rows - n_holdout)) AS weight, count(*) OVER () = 2 AS is_trainable
FROM (SELECT label, count(*) AS n_rows, (count(*) + 2) // 5 AS n_holdout FROM training_rows GROUP BY label)
