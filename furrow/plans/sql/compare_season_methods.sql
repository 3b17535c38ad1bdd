-- uses: typed_weather
SELECT state, year, count(*) AS month_rows, count(*) FILTER (complete) AS complete_rows,
       avg(t2m) AS raw_temp, coalesce(sum(prectotcorr), 0) AS raw_rain, avg(t2m) FILTER (complete) AS complete_temp,
       sum(prectotcorr) FILTER (complete) AS rate_rain,
       sum(prectotcorr * days_in_month) FILTER (complete) AS total_rain_mm
FROM (SELECT *, t2m IS NOT NULL AND prectotcorr IS NOT NULL AS complete FROM typed_weather)
WHERE month BETWEEN 4 AND 9 AND state IS NOT NULL AND year IS NOT NULL
GROUP BY state, year
