-- uses: clean_yield, complete_seasons
SELECT year, state, corn_yield_bu_acre, avg_temp_growing, total_rain_growing
FROM clean_yield JOIN complete_seasons USING (state, year)
