"""Build duplicate clusters from per-tile similarity links without materializing all pairs.

Similarity joins compare nodes in tiles of bounded size. Each tile emits one summary row per linked node, with the
number of rows it links to and the smallest node it can reach within that tile. This is enough to count links
exactly and find connected components, and it stays linear even when near-duplicates have quadratically many links.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from gustline.llm.columns import shuffled
from gustline.sources.folders import ScratchSpace

SUMMARY_SCHEMA = "node long, root long, links long"


def iter_complete_tiles(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no tile is split, yielding each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.logical_or.reduce(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys]
        )
        tile_offsets = np.r_[0, np.flatnonzero(key_changed) + 1]
        if tile_offsets[-1]:
            yield rows.slice(0, tile_offsets[-1]), tile_offsets
        remainder = rows.slice(tile_offsets[-1])
    if remainder:
        yield remainder, np.array([0, len(remainder)])


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return every node's root after merging each ``left``/``right`` pair, using vectorized union-find."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def summarise_tile(
    tile: pa.RecordBatch, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Return the root and link count of each linked node in a tile with columns ``node`` and ``copies``.

    ``pairs`` yields batches of linked row indices and must list each pair of nodes only once.
    """
    (nodes, node_indices), copies = (
        np.unique(tile["node"].to_numpy(), return_inverse=True),
        tile["copies"].to_numpy(),
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        link_counts += np.bincount(
            node_indices[np.r_[left, right]], copies[np.r_[right, left]], len(nodes)
        ).astype(np.int64)
        roots = union_roots(roots, node_indices[left], node_indices[right])
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def build_distinct_nodes(
    df: DataFrame, id_column: str, payload_columns: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate by ``key``, giving each key a ``node`` id, row count (``copies``), minimum id and shared payload."""
    aggregations = F.min(id_column).alias("first_id"), count("*").alias("copies")
    deduplicated = df.groupBy("key").agg(
        *aggregations, *(first(name).alias(name) for name in payload_columns)
    )
    return scratch.stage(deduplicated.withColumn("node", monotonically_increasing_id()))


def _build_edges(pairs: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    endpoints = least(src_column, dst_column).alias("low"), greatest(
        src_column, dst_column
    ).alias("high")
    return pairs.where(col(src_column) != col(dst_column)).select(*endpoints).distinct()


def _node_priority(node: Column, iteration: int) -> Column:
    """Prioritize nodes by id in the first iterations and by hash afterwards.

    Id order contracts a star centered on its smallest node in one iteration; long chains need a random order.
    """
    return node if iteration < 3 else xxhash64(lit(iteration // 2), node)


def connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign a ``component`` to each ``node`` in the (``node``, ``root``) edge list, ignoring self-loops.

    Each iteration contracts every node into the minimum-priority node of its neighborhood, until no edges remain.
    The mappings are then composed in reverse order. This takes a logarithmic number of iterations (Boegeholz, Brand
    and Todor, 2020).
    """
    edges = scratch.stage(_build_edges(links, "node", "root"))
    mappings = []
    while not edges.isEmpty():
        low = col("low")
        high = col("high")
        iteration = len(mappings)
        preferred_endpoint = when(
            _node_priority(low, iteration) <= _node_priority(high, iteration), low
        ).otherwise(high)
        candidates = edges.select(
            explode(array(low, high)).alias("node"), preferred_endpoint.alias("target")
        )
        best_target = min_by("target", _node_priority(col("target"), iteration))
        mapping = shuffled(
            scratch.stage(candidates.groupBy("node").agg(best_target.alias("target")))
        )
        relabeled_edges = edges.join(mapping.toDF("low", "one"), "low").join(
            mapping.toDF("high", "other"), "high"
        )
        edges = scratch.stage(_build_edges(relabeled_edges, "one", "other"))
        mappings.append(mapping)
    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        composed = mapping.join(
            components.toDF("target", "component"), "target", "left"
        )
        components = scratch.stage(
            composed.select("node", coalesce("component", "target").alias("component"))
        )
    return components


def assign_duplicate_clusters(
    nodes: DataFrame, summaries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign each node from ``build_distinct_nodes`` to a duplicate cluster.

    Returns ``key``, ``first_id``, ``n_links``, ``class_id`` and ``leads``. ``n_links`` counts the other rows linked
    to any single copy of the node, and ``class_id`` is the smallest id in its cluster. ``leads`` marks exactly one
    representative per cluster: the node with that id, with ties broken by the smallest key.
    """
    summaries = scratch.stage(summaries)
    labeled_nodes = scratch.stage(
        nodes.join(
            shuffled(summaries.groupBy("node").agg(F.sum("links").alias("links"))),
            "node",
            "left",
        )
        .join(shuffled(connected_components(summaries, scratch)), "node", "left")
        .select(
            "key",
            "first_id",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.min(struct(isnull("first_id"), "first_id", "key")).alias("leader")
    )
    return labeled_nodes.join(shuffled(representatives), "component").select(
        "key",
        "first_id",
        "n_links",
        col("leader.first_id").alias("class_id"),
        (col("key") == col("leader.key")).alias("leads"),
    )
