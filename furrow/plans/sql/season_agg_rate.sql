-- uses: clean_weather
SELECT state, year, avg(t2m) AS avg_temp_growing, sum(prectotcorr) AS total_rain_growing
FROM clean_weather
WHERE month BETWEEN 4 AND 9
GROUP BY state, year
