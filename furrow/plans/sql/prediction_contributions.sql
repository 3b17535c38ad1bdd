-- uses: build_panel
WITH RECURSIVE walk AS (
    SELECT state, year, avg_temp_growing, total_rain_growing, node_id, 'root' AS tested, node_mean AS change
    FROM build_panel, forest_nodes
    WHERE year BETWEEN 2020 AND 2025 AND node_depth = 0
    UNION ALL
    SELECT state, year, avg_temp_growing, total_rain_growing, child.node_id, feature_tested, child.node_mean - mean
    FROM (
        SELECT walk.*, feature AS feature_tested, node_mean AS mean,
               CASE WHEN threshold >= CASE feature WHEN 'year' THEN year
                                                   WHEN 'avg_temp_growing' THEN avg_temp_growing
                                                   WHEN 'total_rain_growing' THEN total_rain_growing
                                                   ELSE (feature = 'state=' || state)::INT END
                    THEN left_id ELSE right_id END AS next_id
        FROM walk JOIN forest_nodes USING (node_id)
        WHERE feature <> 'leaf'
    ) JOIN forest_nodes child ON child.node_id = next_id
), shares AS (
    SELECT state, year, tested, change / (SELECT count(*) FROM forest_nodes WHERE node_depth = 0) AS share FROM walk
)
SELECT state, year, sum(share) AS prediction, sum(share) FILTER (tested = 'root') AS base_value,
       coalesce(sum(share) FILTER (tested LIKE 'state=%'), 0) AS from_state,
       coalesce(sum(share) FILTER (tested = 'year'), 0) AS from_year,
       coalesce(sum(share) FILTER (tested = 'avg_temp_growing'), 0) AS from_temp,
       coalesce(sum(share) FILTER (tested = 'total_rain_growing'), 0) AS from_rain
FROM shares
GROUP BY state, year
