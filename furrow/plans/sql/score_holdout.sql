-- uses: build_panel, forest_leaves
SELECT state, year, corn_yield_bu_acre AS actual, sum(vote ORDER BY vote) AS prediction, actual - prediction AS residual
FROM build_panel JOIN forest_leaves
  ON year > year_above AND year <= year_up_to
 AND avg_temp_growing > temp_above AND avg_temp_growing <= temp_up_to
 AND total_rain_growing > rain_above AND total_rain_growing <= rain_up_to
 AND list_has_all([state], must_be) AND NOT list_contains(must_not_be, state)
WHERE year BETWEEN 2020 AND 2025
GROUP BY state, year, corn_yield_bu_acre
