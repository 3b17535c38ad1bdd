-- Each leaf as the inputs that reach it: a range (above, up_to] for each number, the state that the row must be, and
-- the states that it must not be. A prediction is the sum of the votes of the leaves that hold the row.
WITH RECURSIVE paths AS (
    SELECT node_id, []::STRUCT(feature VARCHAR, threshold DOUBLE, went_right BOOLEAN)[] AS turns
    FROM forest_nodes
    WHERE node_depth = 0
    UNION ALL
    SELECT CASE WHEN went_right THEN right_id ELSE left_id END,
           list_append(turns, struct_pack(feature, threshold, went_right))
    FROM paths JOIN (SELECT *, unnest([false, true]) AS went_right FROM forest_nodes) USING (node_id)
    WHERE feature <> 'leaf'
), turns AS (
    SELECT node_id, unnest(turns, recursive := true) FROM paths
)
SELECT n.node_mean / (SELECT count(*) FROM forest_nodes WHERE node_depth = 0) AS vote,
       coalesce(max(t.threshold) FILTER (t.feature = 'year' AND went_right), '-inf') AS year_above,
       coalesce(min(t.threshold) FILTER (t.feature = 'year' AND NOT went_right), 'inf') AS year_up_to,
       coalesce(max(t.threshold) FILTER (t.feature = 'avg_temp_growing' AND went_right), '-inf') AS temp_above,
       coalesce(min(t.threshold) FILTER (t.feature = 'avg_temp_growing' AND NOT went_right), 'inf') AS temp_up_to,
       coalesce(max(t.threshold) FILTER (t.feature = 'total_rain_growing' AND went_right), '-inf') AS rain_above,
       coalesce(min(t.threshold) FILTER (t.feature = 'total_rain_growing' AND NOT went_right), 'inf') AS rain_up_to,
       coalesce(list(t.feature[7:]) FILTER (t.feature LIKE 'state=%' AND went_right), []) AS must_be,
       coalesce(list(t.feature[7:]) FILTER (t.feature LIKE 'state=%' AND NOT went_right), []) AS must_not_be
FROM forest_nodes n LEFT JOIN turns t USING (node_id)
WHERE n.feature = 'leaf'
GROUP BY n.node_id, n.node_mean
