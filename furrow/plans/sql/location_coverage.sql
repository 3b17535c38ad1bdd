-- uses: clean_yield
SELECT state,
       CASE WHEN lat IS NULL THEN 'no_coordinates' WHEN years IS NULL THEN 'no_yield' ELSE 'covered' END AS status,
       lat, lon, coalesce(years, 0) AS yield_years
FROM locations FULL JOIN (SELECT state, count(*) AS years FROM clean_yield GROUP BY state) USING (state)
