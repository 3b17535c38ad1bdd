-- uses: distinct_requests, state_snapshot, panel_overview
SELECT scenario_id, state, coalesce(r.year, default_year) AS year,
       coalesce(r.avg_temp_growing, mean_temp) AS avg_temp_growing,
       coalesce(r.total_rain_growing, mean_rain) AS total_rain_growing,
       (r.year IS NULL)::INT + (r.avg_temp_growing IS NULL)::INT + (r.total_rain_growing IS NULL)::INT AS defaults_used,
       state_no IS NOT NULL AS known_state,
       (r.year BETWEEN min_year AND max_year
        AND r.avg_temp_growing BETWEEN min_temp - 1e-6 AND max_temp + 1e-6
        AND r.total_rain_growing BETWEEN min_rain - 1e-6 AND max_rain + 1e-6) IS NOT FALSE AS in_range
FROM distinct_requests r LEFT JOIN state_snapshot USING (state), panel_overview
