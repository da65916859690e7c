"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

Each iteration hashes every node, picks the nearby node with the lowest hash as its leader, and rewrites the
edges to connect those leaders. The graph shrinks by a constant factor regardless of topology, so even a long
chain takes only a logarithmic number of iterations. "Nearby" covers a node's neighbours and any node reachable
through edges in the same task, which reduces the number of final iterations on an already small graph.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators import local_components
from playmart.operators.skew import join_summary, join_lookup
from playmart.storage.scratch import IterationCheckpoint, materialize

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(local_components)


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` id that two nodes share if and only if they are connected through the two-column `edges`."""
    leader_mappings = []
    edge_checkpoint = IterationCheckpoint()
    edges = edge_checkpoint.store(_simplify_edges(edges.toDF("a", "b")))
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        for endpoint in ("a", "b"):
            edges = join_summary(
                edges,
                leaders.toDF(endpoint, f"leader_{endpoint}", "degree"),
                [endpoint],
                "degree",
            ).drop("degree")
        edges = edge_checkpoint.store(
            _simplify_edges(edges.selectExpr("leader_a AS a", "leader_b AS b"))
        )
        leader_mappings.append(leaders.drop("degree"))
    edge_checkpoint.clear()

    # Resolve leaders backwards from the last, smallest mapping, so that each mapping is joined only once.
    *earlier_mappings, labels = [
        nodes.withColumn("leader", F.col(node_col)),
        *leader_mappings,
    ]
    for mapping in reversed(earlier_mappings):
        final_leaders = materialize(
            labels.selectExpr("node AS leader", "leader AS _final")
        )
        joined = join_lookup(mapping, final_leaders, ["leader"], "left")
        labels = joined.withColumn("leader", F.coalesce("_final", "leader")).select(
            *mapping.columns
        )
    return labels.withColumnRenamed("leader", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges, treating them as undirected."""
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {
            f"draw_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    candidates = hashed_edges.mapInArrow(
        local_components.propose_leaders,
        f"node {node_type}, draw bigint, leader {node_type}, degree bigint",
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", "draw").alias("leader"), F.sum("degree").alias("degree")
    )
