-- uses: score_holdout
SELECT group_kind, group_name, count(*) AS test_rows, avg(residual) AS bias,
       avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN count(DISTINCT actual) = 1 THEN bool_and(residual = 0)::DOUBLE
            ELSE 1 - avg(residual * residual) / var_pop(actual) END AS r2
FROM (
    SELECT *, unnest(['state', 'year', 'all']) AS group_kind, unnest([state, year::VARCHAR, 'ALL']) AS group_name
    FROM score_holdout
)
GROUP BY group_kind, group_name
