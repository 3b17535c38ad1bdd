-- uses: clean_yield
SELECT state, lat, lon FROM locations WHERE state IN (SELECT state FROM clean_yield)
