-- uses: clean_yield, ingest_weather, season_agg_raw, forest_leaves
WITH panel AS (
    SELECT state, year, avg(t2m) AS avg_temp_growing, sum(prectotcorr) AS rate_sum,
           sum(prectotcorr * day(last_day(make_date(year, month, 1)))) AS total_rain_growing
    FROM ingest_weather JOIN clean_yield USING (state, year)
    WHERE month BETWEEN 4 AND 9 AND t2m IS NOT NULL AND prectotcorr IS NOT NULL
    GROUP BY state, year
), scored AS (
    SELECT state, year, sum(vote) AS prediction
    FROM panel JOIN forest_leaves
      ON year > year_above AND year <= year_up_to
     AND avg_temp_growing > temp_above AND avg_temp_growing <= temp_up_to
     AND total_rain_growing > rain_above AND total_rain_growing <= rain_up_to
     AND list_has_all([state], must_be) AND NOT list_contains(must_not_be, state)
    WHERE year BETWEEN 2020 AND 2025
    GROUP BY state, year
), outputs AS (
    SELECT 'clean_yield' AS stage, state, year, corn_yield_bu_acre AS measure FROM clean_yield
    UNION ALL SELECT 'ingest_weather', state, year, t2m FROM ingest_weather
    UNION ALL SELECT 'season_agg_raw', state, year, total_rain_growing FROM season_agg_raw
    UNION ALL SELECT 'panel_rate_sum', state, year, rate_sum FROM panel
    UNION ALL SELECT 'build_panel', state, year, total_rain_growing FROM panel
    UNION ALL SELECT 'score_holdout', state, year, prediction FROM scored
)
SELECT stage, count(state) AS row_count, count(DISTINCT state) AS state_count, min(year) AS min_year,
       max(year) AS max_year, avg(measure) AS measure_mean
FROM unnest(['clean_yield', 'ingest_weather', 'season_agg_raw', 'panel_rate_sum', 'build_panel', 'score_holdout'])
     AS stages(stage)
LEFT JOIN outputs USING (stage)
GROUP BY stage
