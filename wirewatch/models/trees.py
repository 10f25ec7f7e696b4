"""Compile individual decision trees to SQL CASE expressions."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

# The JVM does not JIT-compile methods larger than 8,000 bytes, and the generated code for more
# nodes than this would approach that limit.
MAX_NODES_PER_METHOD = 200


class Node(NamedTuple):
    """A decision tree node. A split sends a record left if its feature is at most the threshold."""

    tree: int
    node: int
    feature: int
    threshold: float
    left_child: int
    right_child: int
    normal_weight: float
    attack_weight: float

    @property
    def is_leaf(self) -> bool:
        return self.feature < 0

    @property
    def attack_share(self) -> float:
        return self.attack_weight / (self.normal_weight + self.attack_weight)


Tree = dict[int, Node]

# Computes a tree's output for a record from the record's root-to-leaf path.
LeafValueFn = Callable[[list[Node]], float | list[float]]


class Subtree(NamedTuple):
    """The SQL expression for column ``name``. ``below`` lists the subtree columns it depends on."""

    name: str
    sql: str
    nodes: int
    below: tuple[str, ...] = ()


def compile_subtrees(
    tree: Tree, output_col: str, feature_cols: Sequence[str], leaf_value: LeafValueFn
) -> list[Subtree]:
    """Compile a tree into SQL subtrees that each fit in one generated JVM method.

    Subtrees are returned in dependency order; the last one produces ``output_col``.
    ``feature_cols`` gives the column name for each feature index.
    """
    subtrees = []

    def extract_to_column(subtree: Subtree) -> Subtree:
        subtrees.append(subtree)
        return Subtree(subtree.name, subtree.name, 1, (subtree.name,))

    def compile_node(path: list[Node]) -> Subtree:
        node = path[-1]
        col_name = f"{output_col}_{node.node}" if len(path) > 1 else output_col
        if node.is_leaf:
            return Subtree(col_name, _sql_double_literal(leaf_value(path)), 1)
        left, right = (
            compile_node([*path, tree[child]])
            for child in (node.left_child, node.right_child)
        )
        if left.nodes + right.nodes >= MAX_NODES_PER_METHOD:
            left = extract_to_column(left)
            right = extract_to_column(right)
        split_condition = (
            f"{feature_cols[node.feature]} <= {_sql_double_literal(node.threshold)}"
        )
        sql = f"CASE WHEN {split_condition} THEN {left.sql} ELSE {right.sql} END"
        return Subtree(
            col_name, sql, 1 + left.nodes + right.nodes, left.below + right.below
        )

    extract_to_column(compile_node([tree[0]]))
    return subtrees


def _sql_double_literal(value: float | list[float]) -> str:
    if isinstance(value, list):
        return f"array({', '.join(map(_sql_double_literal, value))})"
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
