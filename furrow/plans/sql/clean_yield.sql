-- uses: valid_yields
SELECT year, state, corn_yield_bu_acre
FROM valid_yields
QUALIFY row_number() OVER (PARTITION BY state, year ORDER BY line_no) = 1
