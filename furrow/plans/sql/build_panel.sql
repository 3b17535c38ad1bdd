-- uses: clean_yield, season_agg_total
SELECT year, state, corn_yield_bu_acre, avg_temp_growing, total_rain_growing
FROM clean_yield JOIN season_agg_total USING (state, year)
