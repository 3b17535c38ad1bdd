-- uses: clean_yield, complete_seasons, nearest_locations
WITH lacking AS (
    SELECT state, year FROM clean_yield SEMI JOIN locations USING (state) ANTI JOIN complete_seasons USING (state, year)
)
SELECT l.state, l.year, count(d.state)::INT AS donor_count, avg(d.avg_temp_growing) AS avg_temp_growing,
       avg(d.total_rain_growing) AS total_rain_growing
FROM lacking l
LEFT JOIN nearest_locations n ON l.state = n.state
LEFT JOIN complete_seasons d ON n.neighbor = d.state AND l.year = d.year
GROUP BY l.state, l.year
