"""Connected components by iterative graph contraction (based on Lacki, Mirrokni and Wlodarczyk 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, min_by, xxhash64

from rayfold.llm.frames import join_skewed_lookup, materialize

# A star contracts within two steps under a fixed node ordering, but a long path needs periodic reordering.
_STEPS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (`left`, `right`) edge list with a representative node of its `component`.

    Each step relabels every node with the minimum of itself and its neighbours under the current ordering. Nodes
    with the same label are merged and self-loops are dropped, so the graph shrinks by a constant fraction. The
    neighbours of high-degree nodes are only aggregated, never collected into a list.
    """
    edges = materialize(edges.select("left", "right"), "links")
    label_mappings = []
    while True:
        label_mappings.append(
            materialize(
                _find_min_neighbours(edges, len(label_mappings) // _STEPS_PER_ORDERING),
                "merged-nodes",
            )
        )
        for endpoint in ("left", "right"):
            relabelled = join_skewed_lookup(
                edges.withColumnRenamed(endpoint, "node"), label_mappings[-1], "node"
            )
            edges = relabelled.drop("node").withColumnRenamed("component", endpoint)
        edges = materialize(edges.filter("left != right").distinct(), "links")
        if edges.isEmpty():
            break

    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = join_skewed_lookup(
            mapping.toDF("member", "node"), components, "node", "left"
        )
        components = materialize(
            resolved.selectExpr("member AS node", "nvl(component, node) AS component"),
            "components",
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = explode(array("left", "right"))
    neighbours = edges.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    rank = xxhash64("neighbour", lit(seed)) if seed else col("neighbour")
    return neighbours.groupBy("node").agg(min_by("neighbour", rank).alias("component"))
