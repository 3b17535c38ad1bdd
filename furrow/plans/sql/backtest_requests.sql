-- uses: distinct_requests, state_snapshot, build_panel, forest_leaves
WITH resolved AS (
    SELECT scenario_id, r.state, mean_temp, mean_rain, s.state IS NOT NULL AS is_known, latest_test_year,
           CASE WHEN s.state IS NOT NULL AND latest_test_year IS NULL THEN 2020
                ELSE coalesce(r.year, latest_test_year) END AS year
    FROM distinct_requests r LEFT JOIN state_snapshot s ON r.state = s.state
), points AS (
    SELECT scenario_id, r.state, r.year,
           CASE WHEN NOT is_known THEN 'unknown_state' WHEN latest_test_year IS NULL THEN 'no_test_years'
                WHEN p.year IS NULL THEN 'year_unavailable' ELSE 'observed' END AS status,
           CASE WHEN latest_test_year IS NULL THEN mean_temp ELSE p.avg_temp_growing END AS avg_temp_growing,
           CASE WHEN latest_test_year IS NULL THEN mean_rain ELSE p.total_rain_growing END AS total_rain_growing,
           corn_yield_bu_acre AS actual
    FROM resolved r LEFT JOIN build_panel p ON r.state = p.state AND r.year = p.year AND p.year BETWEEN 2020 AND 2025
), predictions AS (
    SELECT state, year, sum(vote) AS prediction
    FROM (SELECT DISTINCT state, year, avg_temp_growing, total_rain_growing FROM points) JOIN forest_leaves
      ON year > year_above AND year <= year_up_to
     AND avg_temp_growing > temp_above AND avg_temp_growing <= temp_up_to
     AND total_rain_growing > rain_above AND total_rain_growing <= rain_up_to
     AND list_has_all([state], must_be) AND NOT list_contains(must_not_be, state)
    GROUP BY state, year
)
SELECT points.*, prediction, abs(prediction - actual) AS abs_error
FROM points LEFT JOIN predictions USING (state, year)
