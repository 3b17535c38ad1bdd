-- uses: clean_yield, season_agg_rate
SELECT year, state, corn_yield_bu_acre, avg_temp_growing, total_rain_growing
FROM clean_yield JOIN season_agg_rate USING (state, year)
