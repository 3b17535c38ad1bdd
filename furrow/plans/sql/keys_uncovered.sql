-- uses: clean_yield
SELECT state FROM clean_yield EXCEPT SELECT state FROM locations
