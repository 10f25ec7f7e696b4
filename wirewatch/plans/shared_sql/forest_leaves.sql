-- Each leaf as the box of feature values that reach it: above `low` and at most `high`.
-- `credit` is the change in attack share that each feature brings on the way from the root.
WITH RECURSIVE nodes AS (
    SELECT *, attack_weight / (normal_weight + attack_weight) AS share
    FROM (SELECT model_name, unnest(nodes, recursive := true) FROM saved_forests)
), boxes AS (
    SELECT
        *,
        share AS root_share,
        ['-inf', '-inf', '-inf']::DOUBLE[] AS low,
        ['inf', 'inf', 'inf']::DOUBLE[] AS high,
        [0, 0, 0]::DOUBLE[] AS credit
    FROM nodes
    WHERE node = 0
    UNION ALL
    SELECT
        child.*,
        parent.root_share,
        list_transform(parent.low, lambda v, i: if(
            i = parent.feature + 1 AND child.node = parent.right_child,
            greatest(v, parent.threshold), v)),
        list_transform(parent.high, lambda v, i: if(
            i = parent.feature + 1 AND child.node = parent.left_child,
            least(v, parent.threshold), v)),
        list_transform(parent.credit, lambda v, i: if(
            i = parent.feature + 1, v + child.share - parent.share, v))
    FROM boxes AS parent
    JOIN nodes AS child
        ON child.model_name = parent.model_name
        AND child.tree = parent.tree
        AND child.node IN (parent.left_child, parent.right_child)
)
SELECT * FROM boxes WHERE feature = -1
