-- uses: clean_weather
SELECT state, year, month, avg(w.t2m) AS t2m, avg(w.prectotcorr) AS prectotcorr,
       avg(w.prectotcorr) * days_in_month AS monthly_rain_mm, count(*) AS source_rows
FROM clean_weather w
WHERE month BETWEEN 1 AND 12 AND w.t2m <> -999 AND w.prectotcorr <> -999
GROUP BY state, year, month, days_in_month
