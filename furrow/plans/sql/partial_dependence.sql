-- uses: build_panel, forest_leaves
WITH test AS (
    SELECT *, count(*) OVER () AS test_rows FROM build_panel WHERE year BETWEEN 2020 AND 2025
), swept AS (
    SELECT 'avg_temp_growing' AS feature, * REPLACE (grid_value::DOUBLE AS avg_temp_growing)
    FROM test, range(10, 31) AS grid(grid_value)
    UNION ALL
    SELECT 'total_rain_growing', * REPLACE (grid_value::DOUBLE AS total_rain_growing)
    FROM test, range(100, 1051, 50) AS grid(grid_value)
)
SELECT feature, grid_value::INT AS grid_value, test_rows, sum(vote) / test_rows AS mean_prediction
FROM swept JOIN forest_leaves
  ON year > year_above AND year <= year_up_to
 AND avg_temp_growing > temp_above AND avg_temp_growing <= temp_up_to
 AND total_rain_growing > rain_above AND total_rain_growing <= rain_up_to
 AND list_has_all([state], must_be) AND NOT list_contains(must_not_be, state)
GROUP BY feature, swept.grid_value, test_rows
