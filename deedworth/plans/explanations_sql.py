"""DuckDB SQL for the stored forest's predictions."""

from deedworth.deeds import NUMERIC_FEATURES
from deedworth.plans.inputs_sql import TYPED_DEEDS, render_for_each

_INPUT_TEMPLATE = "SELECT row_id, '{name}', coalesce({name}::DOUBLE, avg({name}) OVER (), 0) FROM typed_test"

STORED_FOREST_PRICES = f"""
WITH RECURSIVE {TYPED_DEEDS},
inputs (row_id, feature, value) AS (
    {render_for_each(NUMERIC_FEATURES, _INPUT_TEMPLATE)}
),
tree_nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM stored_trees
),
walk (row_id, tree_id, node) AS (
    SELECT row_id, unnest((SELECT list(tree_id) FROM stored_trees)), 0 FROM deeds_test
    UNION ALL
    SELECT row_id, tree_id, if(value <= threshold, left_child, right_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN inputs USING (row_id, feature)
)
SELECT row_id, avg(node_value) AS prediction, stddev_pop(node_value) AS tree_deviation
FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY row_id
"""
