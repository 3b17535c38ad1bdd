-- uses: monthly_series
SELECT state, month, count(*) AS year_count, avg(t2m) AS mean_temp, stddev_samp(t2m) AS std_temp,
       avg(monthly_rain_mm) AS mean_rain_mm, stddev_samp(monthly_rain_mm) AS std_rain_mm,
       median(monthly_rain_mm) AS median_rain_mm
FROM monthly_series
WHERE year BETWEEN 2000 AND 2019
GROUP BY state, month
