"""Graph traversal to arbitrary depth in a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundery.operators.joins import skew_join
from refundery.storage.scratch import materialize

# Joins per iteration against the same materialized state. Three joins quadruple the distance covered.
_JUMPS_PER_PASS = 3


def trace_ancestors(nodes: DataFrame) -> DataFrame:
    """Trace each `node` to its root through the nullable `parent` column.

    Returns, for each node:

    - `ending`: 'complete' if the last node has no parent, 'broken' if its parent is not in `nodes`,
      'loop' if the path reaches a cycle
    - `root`, `hops`: the last node and the distance to it, null if the path reaches a cycle
    - `anchor`: see `resolve_paths`

    Root nodes, usually the majority, are excluded from the iterations and joined once.
    """
    nodes = materialize(nodes.select("node", "parent"))
    roots = nodes.filter(F.col("parent").isNull()).select(
        F.col("node").alias("anchor"), F.col("node").alias("root")
    )
    paths = skew_join(resolve_paths(nodes.dropna()), roots, ["anchor"], "left")
    is_complete = F.col("root").isNotNull()
    is_acyclic = ~F.col("loops")
    traced = paths.select(
        "node",
        F.when(is_complete, "complete")
        .when(is_acyclic, "broken")
        .otherwise("loop")
        .alias("ending"),
        F.when(is_acyclic, F.coalesce("root", "last")).alias("root"),
        F.when(is_acyclic, F.col("hops") + is_complete.cast("int")).alias("hops"),
        "anchor",
    )
    return traced.unionByName(
        roots.withColumns(
            {"node": F.col("root"), "ending": F.lit("complete"), "hops": F.lit(0)}
        )
    )


def resolve_paths(edges: DataFrame) -> DataFrame:
    """Resolve paths along `(node, parent)` edges by pointer jumping. Each node must have at most one parent.

    Returns, for each node:

    - `loops`: whether its path reaches a cycle
    - `last`, `hops`: for acyclic paths, the last node with an outgoing edge and the distance to it
    - `anchor`: the connected component id, which is the parent of `last` or the minimum node
      in the cycle
    """
    node, has_cycle = F.col("node"), F.col("loops")
    unknown = F.lit(None).cast("boolean")
    initial_state = {
        "last": node,
        "next": F.col("parent"),
        "hops": F.lit(0),
        "least": node,
        "loops": unknown,
    }
    active = materialize(
        edges.withColumns(initial_state).select("node", *initial_state)
    )
    resolved = active.limit(0)
    while not active.isEmpty():
        path_lookup = resolved.unionByName(active).select(
            node.alias("_target"), F.struct(*initial_state).alias("ahead")
        )
        for _ in range(_JUMPS_PER_PASS):
            active = _extend_paths(active, path_lookup)
        paths = materialize(active)
        resolved = resolved.unionByName(paths.filter(has_cycle.isNotNull()))
        active = paths.filter(has_cycle.isNull())
    anchor = F.when(has_cycle, F.col("least")).otherwise(F.col("next"))
    return resolved.select("node", "loops", "last", "hops", anchor.alias("anchor"))


def _extend_paths(paths: DataFrame, path_lookup: DataFrame) -> DataFrame:
    """Extend each active path (`loops` is null) with its next node's path from `path_lookup`.

    If both segments have the same minimum node, that node was visited twice. The path has then
    traversed a full cycle, and that node is the cycle's minimum.
    """
    is_active = F.col("loops").isNull()
    next_path = F.col("ahead")
    # Resolved paths join on their own node to avoid skew from a null join key.
    join_key = F.when(is_active, F.col("next")).otherwise(F.col("node"))
    has_cycle = (
        F.when(next_path.isNull(), False)
        .when(next_path["least"] == F.col("least"), True)
        .otherwise(next_path["loops"])
    )
    min_node = F.when(next_path["loops"], next_path["least"]).otherwise(
        F.least("least", next_path["least"])
    )

    def update_if_extended(name: str, value: Column) -> Column:
        return (
            F.when(is_active & next_path.isNotNull(), value)
            .otherwise(F.col(name))
            .alias(name)
        )

    return (
        paths.withColumn("_target", join_key)
        .join(path_lookup, "_target", "left")
        .select(
            "node",
            update_if_extended("last", next_path["last"]),
            update_if_extended("next", next_path["next"]),
            update_if_extended("hops", F.col("hops") + 1 + next_path["hops"]),
            update_if_extended("least", min_node),
            F.coalesce("loops", has_cycle).alias("loops"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component, given undirected edges `(a, b)`.

    Returns `(node, component)`, excluding each component's minimum node. Each iteration hooks nodes
    to their minimum neighbour and contracts the resulting trees, which at least halves the number of
    connected nodes every two iterations. No step collects a whole component or adjacency list.
    """
    contractions = []
    remaining_edges = materialize(_canonicalize_edges(edges))
    while not remaining_edges.isEmpty():
        parent_edges = remaining_edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        contraction = resolve_paths(parent_edges).select(
            "node", F.col("anchor").alias("component")
        )
        contractions.append(contraction)
        contracted_edges = _relabel(
            _relabel(remaining_edges, "a", contraction), "b", contraction
        )
        remaining_edges = materialize(_canonicalize_edges(contracted_edges))
    components = remaining_edges.toDF("node", "component").limit(0)
    for contraction in contractions:
        components = _relabel(components, "component", contraction).unionByName(
            contraction
        )
    return components.select("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labelled = skew_join(df, components.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
