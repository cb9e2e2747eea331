"""Distributed connected components for graphs that may not fit on one machine.

Each iteration contracts the edges of each partition into stars, which is enough to resolve most
near-duplicate clusters. Stars that span partitions are merged with the small-star and large-star
steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge in a
polylogarithmic number of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from wagecraft.operators.skew import salted_lookup_join
from wagecraft.runtime import materialize, materialize_with_metrics, ship_package

EDGES_PER_TASK = 1_000_000


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's smallest node.

    ``pairs_df`` is an edge list with two integer columns. Edges with a null endpoint are ignored.
    """
    ship_package(pairs_df.sparkSession)
    endpoints = [col(name).cast("long") for name in pairs_df.columns]
    edges_df = pairs_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges_df = edges_df.where(col("node") != col("root"))
    contract = partial(_contract_partition, edges_per_task=edges_per_task)
    while True:
        edges_df, metrics = materialize_with_metrics(edges_df, {"edges": count("*")})
        if not metrics["edges"]:
            return edges_df
        coalesced_df = edges_df.coalesce(math.ceil(metrics["edges"] / edges_per_task))
        stars_df = materialize(
            coalesced_df.mapInArrow(contract, "node long, root long")
        )
        if metrics["edges"] <= edges_per_task or _are_stars_disjoint(stars_df):
            return stars_df
        edges_df = _large_star(materialize(_small_star(stars_df)))


def _contract_partition(
    batches: Iterable[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= edges_per_task:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each non-root node to the smallest node of its component within ``edges``."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Check that no node has multiple roots and that no root has a root of its own."""
    occurrences_df = stars_df.select("node").unionAll(
        stars_df.select("root").distinct()
    )
    return occurrences_df.groupBy("node").count().where(col("count") > 1).isEmpty()


def _small_star(stars_df: DataFrame) -> DataFrame:
    """Link each node and its roots to the smallest root. A node has at most one root per task."""
    with_min_root_df = stars_df.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    )
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return with_min_root_df.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own smallest root, if it has one."""
    parents_df = (
        edges_df.groupBy("node").agg(F.min("root").alias("above")).toDF("root", "above")
    )
    joined_df = salted_lookup_join(edges_df, parents_df, ["root"], "left")
    return joined_df.select("node", coalesce("above", "root").alias("root"))
