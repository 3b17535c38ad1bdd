-- uses: state_snapshot, build_panel, forest_leaves
WITH points AS (
    SELECT s.state, coalesce(p.year, 2020) AS year, coalesce(p.avg_temp_growing, mean_temp) AS avg_temp_growing,
           coalesce(p.total_rain_growing, mean_rain) AS total_rain_growing, p.year IS NOT NULL AS autofilled,
           corn_yield_bu_acre AS actual
    FROM state_snapshot s LEFT JOIN build_panel p ON s.state = p.state AND s.latest_test_year = p.year
)
SELECT points.*, sum(vote) AS prediction, abs(sum(vote) - actual) AS abs_error
FROM points JOIN forest_leaves
  ON year > year_above AND year <= year_up_to
 AND avg_temp_growing > temp_above AND avg_temp_growing <= temp_up_to
 AND total_rain_growing > rain_above AND total_rain_growing <= rain_up_to
 AND list_has_all([state], must_be) AND NOT list_contains(must_not_be, state)
GROUP BY state, year, avg_temp_growing, total_rain_growing, autofilled, actual
