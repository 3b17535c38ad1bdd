-- uses: build_panel
SELECT state, year, row_number() OVER (PARTITION BY state ORDER BY year)::INT AS point_no, corn_yield_bu_acre
FROM build_panel
