-- uses: state_snapshot, panel_overview, forest_leaves
WITH grid AS (
    SELECT state, temp_shift::INT AS temp_shift, rain_percent::INT AS rain_percent, default_year AS year,
           mean_temp + temp_shift AS avg_temp_growing, mean_rain * rain_percent / 100 AS total_rain_growing
    FROM state_snapshot, panel_overview, range(-2, 3) AS shifts(temp_shift), range(60, 141, 20) AS shares(rain_percent)
), scored AS (
    SELECT grid.*, sum(vote) AS prediction
    FROM grid JOIN forest_leaves
      ON year > year_above AND year <= year_up_to
     AND avg_temp_growing > temp_above AND avg_temp_growing <= temp_up_to
     AND total_rain_growing > rain_above AND total_rain_growing <= rain_up_to
     AND list_has_all([state], must_be) AND NOT list_contains(must_not_be, state)
    GROUP BY ALL
)
SELECT *, max(prediction) FILTER (temp_shift = 0 AND rain_percent = 100) OVER (PARTITION BY state) AS base_prediction
FROM scored
