"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import stored

# So many links fit one task, which then finishes the work without more rounds.
TASK_LINKS = 500_000


def _join_up(batches: Iterator[pa.RecordBatch]):
    """Union-find over all links of one task."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (parent := above.setdefault(node, node)) != node:
            above[node] = above[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())],
                                     names=["node", "root"])


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """The smallest node reachable from each linked node, as ``(node, root)``.

    ``links`` has the long columns ``a`` and ``b``; direction does not matter.  Up
    to ``task_links`` links are joined up in one task.  For more, every round hangs each node's larger neighbours below its smallest one, then does
    the same for the smaller neighbours, and writes the links that are left.  The
    rounds end when nothing changes; their number grows with the logarithm of a
    component's size.  Only a row count and a checksum reach the driver.
    """
    edges, state = _observed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    near = Window.partitionBy("a").orderBy("b")
    # The smallest neighbour comes first, so a hub's neighbours stream past and are never held together.
    lowest, again = F.first("b").over(near), F.coalesce(F.lag("b").over(near) == F.col("b"), F.lit(False))
    while state["rows"] > task_links:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.select("a", "b", F.least("a", lowest).alias("low"), again.alias("again"))
                 .where("b > a AND NOT again").select(F.col("b").alias("a"), F.col("low").alias("b")))
        small = (large.select("a", "b", lowest.alias("low"), again.alias("again")).where("NOT again")
                 .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")))
        before = state
        edges, state = _observed(small)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return edges.coalesce(1).mapInArrow(_join_up, "node long, root long")


def _observed(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The links as written, with their number and a checksum."""
    state = Observation()
    edges = stored(edges.observe(state, F.count(F.lit(1)).alias("rows"),
                                 F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "links")
    return edges, state.get
