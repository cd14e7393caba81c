"""Distributed connected components for graphs too large to fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.execution import checkpoint
from parlane.llm.arrays import Batches

_LINKS_SCHEMA = "node bigint, root bigint, changed boolean"


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their component, given edges (``src``, ``dst``)."""
    root = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        src, dst = root[src], root[dst]
    return root


def connected_components(edges: DataFrame, edges_in_memory: int = 1 << 20) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. ``edges`` has two integer columns.

    Nodes that are their own root are omitted. Each iteration compresses paths, repartitions the edges by node, and
    contracts them to stars in chunks of ``edges_in_memory``. Edges are partitioned by their larger endpoint, so a
    huge component stays distributed across all tasks, and path lengths at least halve in each iteration.
    """
    contract = partial(_contract_edges, limit=edges_in_memory)
    links = checkpoint(
        edges.toDF("node", "root")
        .withColumn("changed", F.lit(True))
        .mapInArrow(contract, _LINKS_SCHEMA)
    )
    while not links.filter("changed").isEmpty():
        compressed = (
            compress_paths(links).repartition("node").sortWithinPartitions("node")
        )
        links = checkpoint(compressed.mapInArrow(contract, _LINKS_SCHEMA))
    return links.drop("changed")


def compress_paths(links: DataFrame) -> DataFrame:
    """Repoint each ``node`` to the smallest root of its current ``root``, flagging updated links as ``changed``."""
    # Spark splits a skewed join key only if both sides come directly from a shuffle. If we joined on the grouping
    # column itself, the aggregate would share the join's stage, and all links of a huge component would go to one task.
    parent_roots = (
        links.groupBy("node")
        .agg(F.min("node").alias("root"), F.min("root").alias("above"))
        .drop("node")
    )
    return links.join(parent_roots, "root", "left").select(
        "node",
        F.coalesce("above", "root").alias("root"),
        F.col("above").isNotNull().alias("changed"),
    )


def with_root(
    df: DataFrame, components: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the component root of the node in ``node_column``."""
    roots = components.toDF(node_column, "found_root")
    return (
        df.join(roots, node_column, "left")
        .withColumn(output_column, F.coalesce("found_root", node_column))
        .drop("found_root")
    )


def with_component_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id per ``root``, and ``kept``, which is true for rows with that id."""
    component_ids = df.groupBy("root").agg(F.min(id_column).alias("component_id"))
    is_canonical = F.col(id_column).eqNullSafe(F.col("component_id"))
    return df.join(checkpoint(component_ids), "root").withColumn("kept", is_canonical)


def _contract_edges(batches: Batches, limit: int) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= limit:
            # The last node's edges may continue in the next batch, so carry its contracted edge over.
            star_edges = _build_star_edges(buffer)
            carry_over = star_edges["node"].to_numpy() == batch["node"][-1].as_py()
            yield star_edges.filter(~carry_over)
            buffer = [star_edges.filter(carry_over)]
            num_edges = 0
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    node, root, changed = (
        np.concatenate([batch[name] for batch in batches])
        for name in ("node", "root", "changed")
    )
    node_ids, endpoints = np.unique(np.concatenate([node, root]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    labels = label_local_components(len(node_ids), src, dst)
    non_roots = np.flatnonzero(labels != np.arange(len(node_ids)))
    changed = np.full(len(non_roots), changed.any() or (labels[src] != dst).any())
    return pa.record_batch(
        {
            "node": node_ids[non_roots],
            "root": node_ids[labels[non_roots]],
            "changed": changed,
        }
    )
