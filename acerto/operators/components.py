"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acerto.operators.frames import union_by_name
from acerto.operators.joins import with_group_aggregates
from acerto.workspace import checkpoint_eagerly

# A large component converges to one star, causing skew. The few centres above this degree are salted.
_STAR_EDGES = 32


def find_connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of nodes linked by shared tokens.

    Args:
        links: Materialised or checkpointed DataFrame with non-null `node` and `token` columns.
            Nodes that share a token are connected.

    Returns:
        One row per non-root `node`, with the minimum node of its component as `root`.
    """
    # Link each node to its token's minimum node, which needs one edge each instead of all pairs.
    edges = checkpoint_eagerly(
        _build_edges_to_min(_with_group_min(links, "token", "node"), "node")
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = checkpoint_eagerly(step(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_group_min(_symmetrise_edges(edges), "centre", "neighbour")
    larger_df = neighbours.filter(F.col("neighbour") > F.col("centre"))
    return _build_edges_to_min(
        larger_df.withColumn("least", F.least("least", "centre")), "neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints = _with_group_min(edges, "node", "root").withColumn(
        "end", F.explode(F.array("node", "root"))
    )
    return _build_edges_to_min(endpoints, "end")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("centre")) & (F.col("degree") > 1)
    ).isEmpty()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return union_by_name(
        [edges.toDF("centre", "neighbour"), edges.toDF("neighbour", "centre")]
    )


def _with_group_min(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    return with_group_aggregates(
        df, [group_col], {"least": F.min(value_col)}, _STAR_EDGES
    )


def _build_edges_to_min(df: DataFrame, source_col: str) -> DataFrame:
    """Return the distinct edges from `source_col` to `least`, excluding self-loops."""
    edges = df.select(F.col(source_col).alias("node"), F.col("least").alias("root"))
    return edges.filter(F.col("node") != F.col("root")).distinct()
