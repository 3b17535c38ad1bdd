-- uses: scenario_defaults, forest_leaves
WITH predictions AS (
    SELECT scenario_id, sum(vote) AS prediction
    FROM scenario_defaults JOIN forest_leaves
      ON year > year_above AND year <= year_up_to
     AND avg_temp_growing > temp_above AND avg_temp_growing <= temp_up_to
     AND total_rain_growing > rain_above AND total_rain_growing <= rain_up_to
     AND list_has_all([state], must_be) AND NOT list_contains(must_not_be, state)
    WHERE state IS NOT NULL
    GROUP BY scenario_id
)
SELECT scenario_id, state, year, avg_temp_growing, total_rain_growing, in_range,
       CASE WHEN year BETWEEN 2020 AND 2025 THEN 'TEST' WHEN year IS NOT NULL THEN 'TRAIN' END AS split_label,
       prediction
FROM scenario_defaults LEFT JOIN predictions USING (scenario_id)
