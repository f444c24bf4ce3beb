"""Connected components of a graph given as edges, by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topline.session import shared_root


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one batch at a time: each node with the smallest node it reaches there."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.stack([batch.column("a").to_numpy(), batch.column("b").to_numpy()])
        nodes, at = np.unique(ends, return_inverse=True)
        parent = list(range(len(nodes)))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for x, y in at.reshape(2, -1).T.tolist():
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        top = np.fromiter((root(x) for x in range(len(nodes))), np.int64, len(nodes))
        below = np.flatnonzero(top != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[below]), pa.array(nodes[top[below]])], ["a", "b"])


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on its smallest neighbour: the larger ones, or the smaller ones."""
    if large:
        pairs = edges.union(edges.select("b", "a"))
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        out = (joined.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .union(least.select("a", "m")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a long, b long); a component is named by its smallest node.

    Each batch of edges is first reduced to a spanning forest by a local union-find, then nodes are hung
    on their smallest neighbours in alternating rounds until nothing changes. No task ever holds a
    component: a node's smallest neighbour is an aggregate, joined back to its edges. Loops and edges
    with a null end are ignored; a node without other edges is not returned.
    """
    shared_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where("a <> b").mapInArrow(_forests, "a long, b long").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = _star(_star(edges, large=True), large=False).checkpoint()
