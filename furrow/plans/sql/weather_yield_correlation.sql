-- uses: screened_panel
WITH detrended AS (
    SELECT *, CASE WHEN count(*) OVER own >= 5
                   THEN corn_yield_bu_acre - regr_slope(corn_yield_bu_acre, year) OVER own * (year - 2000.0) END AS rest
    FROM screened_panel
    WINDOW own AS (PARTITION BY state)
)
SELECT state, count(*) AS year_count,
       CASE WHEN stddev_samp(rest) >= 0.001 AND stddev_samp(avg_temp_growing) >= 0.001
            THEN corr(rest, avg_temp_growing) END AS temp_corr,
       CASE WHEN stddev_samp(rest) >= 0.001 AND stddev_samp(total_rain_growing) >= 0.001
            THEN corr(rest, total_rain_growing) END AS rain_corr
FROM detrended
GROUP BY state
