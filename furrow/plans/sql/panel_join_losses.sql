-- uses: clean_yield, season_agg_total
SELECT state, year,
       CASE WHEN state IN (SELECT state FROM season_agg_total) THEN 'year_without_weather'
            ELSE 'state_without_weather' END AS reason
FROM clean_yield ANTI JOIN season_agg_total USING (state, year)
UNION ALL
SELECT state, year,
       CASE WHEN state IN (SELECT state FROM clean_yield) THEN 'year_without_yield' ELSE 'state_without_yield' END
FROM season_agg_total ANTI JOIN clean_yield USING (state, year)
