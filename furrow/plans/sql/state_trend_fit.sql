-- uses: clean_yield
WITH lines AS (
    SELECT state, regr_slope(corn_yield_bu_acre, year - 2000.0) AS slope,
           regr_intercept(corn_yield_bu_acre, year - 2000.0) AS level_2000
    FROM clean_yield
    GROUP BY state
    HAVING count(*) >= 3
)
SELECT state, count(*) AS year_count, min(year) AS first_year, max(year) AS last_year, slope, level_2000,
       sqrt(avg(pow(corn_yield_bu_acre - level_2000 - slope * (year - 2000.0), 2))) AS rmse
FROM clean_yield LEFT JOIN lines USING (state)
GROUP BY state, slope, level_2000
