"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from bidloom.operators.joins import lookup
from bidloom.runtime import checkpoint

# Two passes with the same hash order contract any star graph, the usual shape of a duplicate group.
_PASSES_PER_ORDER = 3


def _replace_with_parent(
    rows: DataFrame, name: str, parents: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace the node in column `name` with its parent, if it has one."""
    parent_lookup = parents.selectExpr(*scope, f"node AS {name}", "parent AS next_node")
    return (
        lookup(rows, parent_lookup, [*scope, name])
        .withColumn(name, coalesce("next_node", name))
        .drop("next_node")
    )


def _normalize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        *scope, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return checkpoint(canonical_edges.distinct())


def with_component(
    nodes: DataFrame,
    node_column: str,
    edges: DataFrame,
    scope: Sequence[str] = ("account_id",),
) -> DataFrame:
    """Add a `component` column identifying each node's connected component.

    `edges` contains the endpoints `a` and `b` and the `scope` columns within which a node is
    unique. Each pass merges every node into the member of its neighbourhood with the smallest
    hash. This shrinks any graph by a constant factor on average, so even a long chain needs only
    O(log n) passes, and no component is ever collected into a single task.
    """
    parent_mappings: list[DataFrame] = []
    edges = _normalize_edges(edges, scope)
    while not edges.isEmpty():
        hash_order = f"xxhash64(other, {len(parent_mappings) // _PASSES_PER_ORDER})"
        parents = checkpoint(
            edges.selectExpr(
                *scope, "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
            )
            .groupBy(*scope, "node")
            .agg(expr(f"min_by(other, {hash_order}) AS parent"))
        )
        parent_mappings.append(parents)
        edges = _normalize_edges(
            _replace_with_parent(
                _replace_with_parent(edges, "a", parents, scope), "b", parents, scope
            ),
            scope,
        )

    labelled_nodes = nodes.withColumn("component", col(node_column))
    if not parent_mappings:
        return labelled_nodes
    roots = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        roots = _replace_with_parent(parents, "parent", roots, scope)
    return _replace_with_parent(labelled_nodes, "component", roots, scope)
