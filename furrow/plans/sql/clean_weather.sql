-- uses: typed_weather
SELECT state, year, month, t2m, prectotcorr, days_in_month, prectotcorr * days_in_month AS monthly_rain_mm
FROM typed_weather
WHERE COLUMNS(['state', 'year', 'month', 't2m', 'prectotcorr']) IS NOT NULL
