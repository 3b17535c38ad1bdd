-- uses: build_panel
SELECT count(*) AS row_count, count(DISTINCT state) AS state_count, min(year) AS min_year, max(year) AS max_year,
       max(least(year, 2024)) AS default_year, min(avg_temp_growing) AS min_temp, max(avg_temp_growing) AS max_temp,
       min(total_rain_growing) AS min_rain, max(total_rain_growing) AS max_rain
FROM build_panel
