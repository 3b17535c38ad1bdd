-- uses: clean_yield, ingest_weather, season_agg_raw
WITH panel AS (
    SELECT 'Year,State,corn_yield_bu_acre,avg_temp_growing,total_rain_growing' AS header_line, state, year,
           corn_yield_bu_acre, avg(t2m) AS temperature, sum(prectotcorr) AS rate_sum,
           sum(prectotcorr * day(last_day(make_date(year, month, 1)))) AS millimeters
    FROM ingest_weather JOIN clean_yield USING (state, year)
    WHERE month BETWEEN 4 AND 9 AND t2m IS NOT NULL AND prectotcorr IS NOT NULL
    GROUP BY state, year, corn_yield_bu_acre
), records AS (
    SELECT 'ingest_weather' AS table_name, 'State,Year,Month,T2M,PRECTOTCORR' AS header_line, state, year, month,
           NULL::DOUBLE AS corn_yield_bu_acre, t2m AS temperature, prectotcorr AS rain
    FROM ingest_weather
    UNION ALL
    SELECT 'clean_yield', 'Year,State,corn_yield_bu_acre', state, year, NULL, corn_yield_bu_acre, NULL, NULL
    FROM clean_yield
    UNION ALL
    SELECT 'season_agg_raw', 'State,Year,avg_temp_growing,total_rain_growing', state, year, NULL, NULL,
           avg_temp_growing, total_rain_growing
    FROM season_agg_raw
    UNION ALL
    SELECT 'panel_rate_sum', header_line, state, year, NULL, corn_yield_bu_acre, temperature, rate_sum FROM panel
    UNION ALL
    SELECT 'build_panel', header_line, state, year, NULL, corn_yield_bu_acre, temperature, millimeters FROM panel
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY state, year, month) AS record_no,
       * EXCLUDE (table_name)
FROM records
