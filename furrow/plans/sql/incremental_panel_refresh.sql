-- uses: build_panel, valid_yields, typed_weather
WITH yield_loads AS (
    SELECT state, year, min(loaded_at) AS earliest, max(loaded_at) AS latest FROM valid_yields GROUP BY ALL
), weather_loads AS (
    SELECT state, year, min(loaded_at) AS earliest, max(loaded_at) AS latest
    FROM typed_weather
    WHERE month BETWEEN 4 AND 9 AND t2m IS NOT NULL AND prectotcorr IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, CASE WHEN greatest(y.earliest, w.earliest) >= TIMESTAMP '2025-09-01' THEN 'inserted'
                 WHEN greatest(y.latest, w.latest) >= TIMESTAMP '2025-09-01' THEN 'refreshed'
                 ELSE 'kept' END AS refresh_status
FROM build_panel p JOIN yield_loads y USING (state, year) JOIN weather_loads w USING (state, year)
