-- The seasons that have all six months in the monthly series.
-- uses: monthly_series
SELECT state, year, avg(t2m) AS avg_temp_growing, sum(monthly_rain_mm) AS total_rain_growing
FROM monthly_series
WHERE month BETWEEN 4 AND 9
GROUP BY state, year
HAVING count(*) = 6
