-- uses: clean_yield, monthly_series
WITH windows AS (
    SELECT first_month::INT AS first_month, unnest(range(first_month, 13))::INT AS last_month
    FROM range(1, 13) AS starts(first_month)
), full_years AS (
    SELECT * FROM clean_yield JOIN monthly_series USING (state, year)
    WHERE year BETWEEN 2000 AND 2019
    QUALIFY count(*) OVER (PARTITION BY state, year) = 12
), reduced AS (
    SELECT first_month, last_month, state, year, corn_yield_bu_acre AS harvest, avg(t2m) AS heat,
           sum(monthly_rain_mm) AS rain
    FROM full_years JOIN windows ON month BETWEEN first_month AND last_month
    GROUP BY ALL
), centered AS (
    SELECT first_month, last_month, harvest - avg(harvest) OVER own AS harvest, heat - avg(heat) OVER own AS heat,
           rain - avg(rain) OVER own AS rain
    FROM reduced
    WINDOW own AS (PARTITION BY first_month, last_month, state)
)
SELECT first_month, last_month, count(harvest) AS row_count,
       CASE WHEN stddev_samp(harvest) > 1e-9 AND stddev_samp(heat) > 1e-9 THEN corr(harvest, heat) END AS temp_corr,
       CASE WHEN stddev_samp(harvest) > 1e-9 AND stddev_samp(rain) > 1e-9 THEN corr(harvest, rain) END AS rain_corr
FROM windows LEFT JOIN centered USING (first_month, last_month)
GROUP BY first_month, last_month
