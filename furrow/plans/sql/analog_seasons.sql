-- uses: scenario_defaults, screened_panel
WITH nearest AS (
    SELECT scenario_id, state, p.year AS analog_year, corn_yield_bu_acre AS analog_yield,
           sqrt(pow(r.avg_temp_growing - p.avg_temp_growing, 2)
                + pow((r.total_rain_growing - p.total_rain_growing) / 100, 2)) AS distance
    FROM scenario_defaults r JOIN screened_panel p USING (state)
    WHERE isfinite(r.avg_temp_growing) AND isfinite(r.total_rain_growing)
    QUALIFY distance <= min(distance) OVER (PARTITION BY scenario_id) + 1e-6
)
SELECT * FROM nearest QUALIFY analog_year = max(analog_year) OVER (PARTITION BY scenario_id)
