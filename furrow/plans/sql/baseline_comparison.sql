-- uses: score_holdout, build_panel
WITH guesses AS (
    SELECT s.state, s.year, actual, prediction,
           avg(h.corn_yield_bu_acre) FILTER (h.year BETWEEN 2000 AND 2019) AS state_mean,
           arg_max(h.corn_yield_bu_acre, h.year) AS last_known
    FROM score_holdout s LEFT JOIN build_panel h ON s.state = h.state AND h.year < s.year
    GROUP BY ALL
), residuals AS (
    SELECT actual, unnest(['saved_forest', 'overall_mean', 'state_mean', 'last_known']) AS predictor,
           actual - unnest([prediction, mean, coalesce(state_mean, mean), coalesce(last_known, mean)]) AS residual
    FROM guesses, (SELECT avg(corn_yield_bu_acre) AS mean FROM build_panel WHERE year BETWEEN 2000 AND 2019)
    WHERE mean IS NOT NULL
)
SELECT predictor, count(*) AS test_rows,
       avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN count(DISTINCT actual) = 1 THEN bool_and(residual = 0)::DOUBLE
            ELSE 1 - avg(residual * residual) / var_pop(actual) END AS r2
FROM residuals
GROUP BY predictor
