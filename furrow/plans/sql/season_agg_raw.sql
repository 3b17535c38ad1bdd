-- uses: ingest_weather
SELECT state, year, avg(t2m) AS avg_temp_growing, coalesce(sum(prectotcorr), 0) AS total_rain_growing
FROM ingest_weather
WHERE month BETWEEN 4 AND 9
GROUP BY state, year
