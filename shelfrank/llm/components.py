"""Distributed connected components for graphs that need not fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import join_dimension
from shelfrank.sources.workspace import materialize

_EDGE_SCHEMA = "node long, root long"


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component, given edges as two id columns.

    Each iteration halves path lengths by pointer jumping, then contracts the edges within each partition. Edges are
    partitioned by their larger endpoint, so a very large component stays spread across all tasks.
    """
    edges = id_pairs.select(
        F.greatest(*id_pairs.columns).alias("node"),
        F.least(*id_pairs.columns).alias("root"),
    )
    edges = materialize(edges.mapInArrow(_contract_partition_edges, _EDGE_SCHEMA))
    while not _is_star_forest(edges):
        parents = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        compressed = join_dimension(edges, parents, "root").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        edges = materialize(
            compressed.repartition("node").mapInArrow(
                _contract_partition_edges, _EDGE_SCHEMA
            )
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root also appears as a node."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.bool_or(F.col("role") == "node").alias("is_node"), F.count("*").alias("edges")
    )
    return degrees.filter("is_node AND edges > 1").isEmpty()


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to one per non-root node, pointing to the smallest id in its local component."""
    if not (non_empty_batches := [batch for batch in batches if len(batch)]):
        return
    edges = pa.Table.from_batches(non_empty_batches)
    ids, endpoint_indices = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    nodes, roots = endpoint_indices.reshape(2, -1)
    labels = np.arange(len(ids))
    while (labels[nodes] != labels[roots]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[nodes], labels[roots]),
            np.minimum(labels[nodes], labels[roots]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    non_roots = np.flatnonzero(labels != np.arange(len(ids)))
    yield pa.record_batch({"node": ids[non_roots], "root": ids[labels[non_roots]]})
