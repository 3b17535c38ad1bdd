-- uses: score_holdout
SELECT count(*) AS test_rows,
       avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN count(DISTINCT actual) = 1 THEN bool_and(residual = 0)::DOUBLE
            ELSE 1 - avg(residual * residual) / var_pop(actual) END AS r2,
       min(actual) AS actual_min, max(actual) AS actual_max
FROM score_holdout
