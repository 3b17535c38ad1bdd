-- uses: build_panel
WITH vocabulary AS (
    SELECT state, row_number() OVER (ORDER BY state) - 1 AS slot
    FROM build_panel
    WHERE year BETWEEN 2000 AND 2019
    GROUP BY state
)
SELECT state, year, slot, 'state=' || state AS feature, 1::DOUBLE AS feature_value
FROM build_panel JOIN vocabulary USING (state)
UNION ALL
SELECT state, year, (SELECT count(*) FROM vocabulary) + unnest([0, 1, 2]),
       unnest(['year', 'avg_temp_growing', 'total_rain_growing']), unnest([year, avg_temp_growing, total_rain_growing])
FROM build_panel
