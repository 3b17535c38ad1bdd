-- uses: complete_seasons
WITH baselines AS (
    SELECT state, count(*) AS years, avg(avg_temp_growing) AS temp_mean, stddev_samp(avg_temp_growing) AS temp_std,
           avg(total_rain_growing) AS rain_mean, stddev_samp(total_rain_growing) AS rain_std
    FROM complete_seasons
    WHERE year BETWEEN 2000 AND 2019
    GROUP BY state
)
SELECT state, year, avg_temp_growing, total_rain_growing, coalesce(years, 0) AS baseline_years,
       CASE WHEN years >= 5 AND temp_std >= 1e-6 THEN (avg_temp_growing - temp_mean) / temp_std END AS temp_z,
       CASE WHEN years >= 5 AND rain_std >= 1e-6 THEN (total_rain_growing - rain_mean) / rain_std END AS rain_z
FROM complete_seasons LEFT JOIN baselines USING (state)
