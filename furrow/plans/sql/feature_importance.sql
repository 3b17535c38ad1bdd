WITH splits AS (
    SELECT n.tree_no, n.feature, n.samples * n.impurity - l.samples * l.impurity - r.samples * r.impurity AS gain
    FROM forest_nodes n JOIN forest_nodes l ON n.left_id = l.node_id JOIN forest_nodes r ON n.right_id = r.node_id
    WHERE n.feature <> 'leaf'
), trees AS (
    SELECT tree_no, sum(gain) AS tree_gain FROM splits GROUP BY tree_no HAVING tree_gain > 0
), features AS (
    SELECT feature, sum(gain / tree_gain) / (SELECT count(*) FROM trees) AS importance
    FROM splits JOIN trees USING (tree_no)
    GROUP BY feature
)
SELECT row_number() OVER (ORDER BY importance DESC, feature)::INT AS rank_no, feature, importance
FROM features
QUALIFY rank_no <= 15
