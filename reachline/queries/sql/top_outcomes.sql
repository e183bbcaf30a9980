-- uses: training_rows
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, outcome NULLS LAST) AS INTEGER) AS place, outcome,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM training_rows GROUP BY outcome QUALIFY place <= 20
