-- uses: response_months
SELECT state, year, response_id, avg(t2m) AS avg_temp_growing, coalesce(sum(prectotcorr), 0) AS total_rain_growing
FROM response_months
WHERE month BETWEEN 4 AND 9
GROUP BY state, year, response_id
QUALIFY response_id = max(response_id) OVER (PARTITION BY state)
