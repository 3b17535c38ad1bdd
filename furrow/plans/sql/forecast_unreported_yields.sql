-- uses: monthly_series, clean_yield, climate_normals, forest_leaves
WITH unreported AS (
    SELECT DISTINCT state, year FROM monthly_series ANTI JOIN clean_yield USING (state, year) WHERE month BETWEEN 4 AND 9
), months AS (
    SELECT state, year, t2m IS NOT NULL AS is_observed, coalesce(t2m, mean_temp) AS temperature,
           coalesce(monthly_rain_mm, mean_rain_mm) AS rain
    FROM (SELECT *, unnest([4, 5, 6, 7, 8, 9]) AS month FROM unreported)
    LEFT JOIN monthly_series USING (state, year, month)
    LEFT JOIN climate_normals USING (state, month)
), outlooks AS (
    SELECT state, year, count_if(is_observed)::INTEGER AS observed_months,
           CASE WHEN count(temperature) = 6 THEN avg(temperature) END AS avg_temp_growing,
           CASE WHEN count(temperature) = 6 THEN sum(rain) END AS total_rain_growing
    FROM months
    GROUP BY state, year
), predictions AS (
    SELECT state, year, sum(vote) AS prediction
    FROM outlooks JOIN forest_leaves
      ON year > year_above AND year <= year_up_to
     AND avg_temp_growing > temp_above AND avg_temp_growing <= temp_up_to
     AND total_rain_growing > rain_above AND total_rain_growing <= rain_up_to
     AND list_has_all([state], must_be) AND NOT list_contains(must_not_be, state)
    GROUP BY state, year
)
SELECT outlooks.*, prediction FROM outlooks LEFT JOIN predictions USING (state, year)
