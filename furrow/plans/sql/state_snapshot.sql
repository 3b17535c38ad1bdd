-- uses: build_panel
SELECT state, row_number() OVER (ORDER BY state) AS state_no, count(*) AS year_count,
       avg(corn_yield_bu_acre) AS mean_yield, min(corn_yield_bu_acre) AS min_yield,
       max(corn_yield_bu_acre) AS max_yield, avg(avg_temp_growing) AS mean_temp, avg(total_rain_growing) AS mean_rain,
       coalesce(string_agg(year, ',' ORDER BY year) FILTER (year BETWEEN 2020 AND 2025), '') AS test_years,
       max(year) FILTER (year BETWEEN 2020 AND 2025) AS latest_test_year
FROM build_panel
GROUP BY state
