-- uses: distinct_requests, build_panel
SELECT scenario_id, r.state, r.year, p.state IS NOT NULL AS autofilled, p.avg_temp_growing, p.total_rain_growing,
       corn_yield_bu_acre AS actual
FROM distinct_requests r LEFT JOIN build_panel p ON r.state = p.state AND r.year = p.year
