-- uses: score_holdout
SELECT floor(actual / 10) * 10 AS actual_from, floor(prediction / 10) * 10 AS prediction_from, count(*) AS points,
       min(min(actual)) OVER () AS diagonal_min, max(max(actual)) OVER () AS diagonal_max
FROM score_holdout
GROUP BY actual_from, prediction_from
