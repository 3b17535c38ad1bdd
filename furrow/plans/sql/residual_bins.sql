-- uses: score_holdout
SELECT bin_no::INT AS bin_no, count(*) AS test_rows, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(residual) AS mean_residual,
       avg(abs(residual)) AS mae
FROM (
    SELECT *, 1 + 10 * (row_number() OVER (ORDER BY round(prediction, 9), state, year) - 1) // count(*) OVER ()
              AS bin_no
    FROM score_holdout
)
GROUP BY bin_no
