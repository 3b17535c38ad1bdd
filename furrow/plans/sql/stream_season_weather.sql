-- uses: typed_weather
SELECT state, year, avg(t2m) AS avg_temp_growing, sum(prectotcorr * days_in_month) AS total_rain_growing,
       count(*) AS month_rows, count(DISTINCT month)::INT AS months_seen, max(loaded_at) AS last_loaded_at
FROM typed_weather
WHERE month BETWEEN 4 AND 9 AND COLUMNS(['state', 'year', 't2m', 'prectotcorr']) IS NOT NULL
GROUP BY state, year
