"""Near-duplicate detection for embeddings using an inverted file index with product quantisation (IVF-PQ).

Each distinct vector is PQ-encoded and assigned to its nearest inverted list. It also acts as a query, probing as
many lists as the target recall requires. Candidates are selected by distance table lookups. The distance bound
includes each member's quantisation error, so by the triangle inequality no link is lost, and candidates are then
verified by exact cosine similarity. A list's members and queries (the ``visitor`` role in column names) are split
into blocks, and each pair of a member block and a query block is compared as one tile.

Each list has two cells: a core with the members within half the threshold angle of the centroid, and a rim with the
rest. Any two core members are linked, so they are never compared, and a query probes a core only if it is close
enough to link to a member. The cost of a dense cluster of near-duplicates is therefore linear, not quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from gustline.llm.arrays import to_list_array, offsets, parent_indices, concat_ranges
from gustline.llm.columns import materialize
from gustline.llm.links import (
    SUMMARY_SCHEMA,
    assign_duplicate_clusters,
    build_distinct_nodes,
    summarise_tile,
    iter_complete_tiles,
)
from gustline.llm.quantiser import (
    SUBSPACE_WIDTH,
    HOLDOUT_SIZE,
    Quantiser,
    train_quantiser,
)
from gustline.sources.folders import ScratchSpace

# The rim of list n is cell 2n, and its core is cell 2n + 1.
_TILE = ("cell", "length", "member_block", "visitor_block")
_ROUNDING_SLACK = 1e-4
_COSINE_SLACK = 1e-9


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``recall`` is the approximate recall for pairs exactly at the threshold. A ``recall`` of 1 probes every list,
    which is exact but takes quadratic time.

    The index is trained on a hash sample of at most ``sample_size`` vectors. The number of lists is the square root
    of the vector count, capped at ``sample_size // 16``. Up to ``HOLDOUT_SIZE`` additional vectors are held out from
    training to calibrate how many lists to probe.

    A task holds one member block and one query block, and compares ``rows_at_once`` rows of each at a time. A query
    is shuffled once per member block, so blocks should be as large as memory allows.
    """

    threshold: float = 0.9
    recall: float = 0.98
    sample_size: int = 32_768
    block_members: int = 16_384
    block_visitors: int = 32_768
    rows_at_once: int = 1024
    seed: int = 0


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _normalise_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise in double precision, then truncate or zero-pad to ``dim``, which never increases a distance."""
    lengths = pc.list_value_length(vectors).to_numpy()
    row_indices = parent_indices(lengths)
    starts = offsets(lengths)[:-1]
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), starts)[row_indices]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_indices]
    unit_vectors = np.zeros((len(vectors), dim))
    unit_vectors[np.arange(dim) < lengths[:, None]] = values[
        concat_ranges(starts, np.minimum(lengths, dim))
    ]
    return unit_vectors


def _fit_quantiser(vectors: DataFrame, search: VectorSearchConfig) -> Quantiser:
    n_lists = max(min(math.isqrt(vectors.count()), search.sample_size // 16), 1)
    n_train = min(search.sample_size, max(32 * n_lists, 8192))
    n_samples = n_train + min(n_train, HOLDOUT_SIZE)
    sample = (
        vectors.orderBy("key")
        .limit(n_samples)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    dim = (
        math.ceil(np.median(pc.list_value_length(sample)) / SUBSPACE_WIDTH)
        * SUBSPACE_WIDTH
    )
    return train_quantiser(
        _normalise_vectors(sample, dim),
        n_lists,
        search.threshold,
        search.recall,
        search.seed,
    )


def _build_index_entry(quantiser: Quantiser, threshold: float) -> Column:
    """Return a vector's assigned cell (``home``), probed cells (``visits``), PQ ``code`` and quantisation ``error``."""
    angle = math.acos(threshold)
    core_cutoff = math.cos(angle / 2) + _COSINE_SLACK
    probe_cutoff = math.cos(angle / 2 + angle) - _COSINE_SLACK

    @arrow_udf("home int, visits array<int>, code binary, error double")
    def encode_entries(vectors: pa.Array) -> pa.Array:
        unit_vectors = _normalise_vectors(vectors, quantiser.width)
        list_ids, codes, errors = quantiser.encode(unit_vectors)
        cosines = quantiser.cosines(unit_vectors, list_ids)
        rims = 2 * list_ids
        cores = 2 * list_ids + 1
        home_cells = np.where(cosines[:, 0] >= core_cutoff, cores[:, 0], rims[:, 0])
        probe_mask = np.hstack(
            [
                np.ones(rims.shape, bool),
                (cosines >= probe_cutoff) & (cores != home_cells[:, None]),
            ]
        )
        probed_cells = to_list_array(
            np.hstack([rims, cores])[probe_mask], probe_mask.sum(axis=1)
        )
        fields = home_cells, probed_cells, pa.array(map(bytes, codes)), errors
        return pa.StructArray.from_arrays(fields, ["home", "visits", "code", "error"])

    return encode_entries("embedding")


def _in_tiles(indexed: DataFrame, search: VectorSearchConfig) -> DataFrame:
    """Partition and sort members and queries by tile, with queries first. Only members have an ``entry``."""
    members, queries = (
        indexed.withColumn("cell", cell)
        for cell in (col("home"), explode("entry.visits"))
    )

    def count_blocks(df: DataFrame, role: str, block_size: int) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / block_size).alias(f"{role}_blocks")
        )

    member_blocks = count_blocks(members, "member", search.block_members)
    # Small enough to broadcast: one row per cell, and at most sample_size / 8 cells.
    block_counts = broadcast(
        member_blocks.join(
            count_blocks(queries, "visitor", search.block_visitors), "cell"
        )
    )

    def assign_tiles(
        df: DataFrame, role: str, other_role: str, *extra_cols: str
    ) -> DataFrame:
        return (
            df.join(block_counts, "cell")
            .withColumn(f"{role}_block", pmod(xxhash64("node"), col(f"{role}_blocks")))
            .withColumn(
                f"{other_role}_block",
                explode(sequence(lit(0), col(f"{other_role}_blocks") - 1)),
            )
            .select(*_TILE, "node", "copies", "home", "embedding", *extra_cols)
        )

    member_df = assign_tiles(members, "member", "visitor", "entry")
    query_df = assign_tiles(queries, "visitor", "member")
    tiled_df = member_df.unionByName(query_df, allowMissingColumns=True)
    return tiled_df.repartition(*_TILE).sortWithinPartitions(
        *_TILE, col("entry").isNotNull()
    )


def _find_links_between(
    members: pa.RecordBatch,
    queries: pa.RecordBatch,
    quantiser: Quantiser,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member and query row indices of each linked pair."""
    entries = members["entry"]
    dim = max(members["length"][0].as_py(), quantiser.width)
    codes = np.frombuffer(
        b"".join(entries.field("code").to_pylist()), np.uint8
    ).reshape(len(entries), -1)
    query_vectors = _normalise_vectors(queries["embedding"], dim)
    distances = quantiser.distances(
        members["cell"][0].as_py() // 2, codes, query_vectors[:, : quantiser.width]
    )
    bounds = (
        math.sqrt(2 - 2 * threshold) + entries.field("error").to_numpy()
    ) ** 2 + _ROUNDING_SLACK

    # If two vectors probe each other's cells, count the pair only when the query has the smaller node id.
    is_probed = np.zeros((len(entries), 2 * len(quantiser.centroids)), bool)
    probed_cells = entries.field("visits")
    is_probed[
        parent_indices(probed_cells.value_lengths().to_numpy()),
        probed_cells.flatten().to_numpy(),
    ] = True
    is_smaller = queries["node"].to_numpy() < members["node"].to_numpy()[:, None]
    is_candidate = (distances <= bounds[:, None]) & (
        is_smaller | ~is_probed.take(queries["home"].to_numpy(), axis=1)
    )

    member_indices = np.flatnonzero(is_candidate.any(axis=1))
    query_indices = np.flatnonzero(is_candidate.any(axis=0))
    cosines = (
        _normalise_vectors(members["embedding"], dim)[member_indices]
        @ query_vectors[query_indices].T
    )
    match_rows, match_cols = np.nonzero(
        is_candidate[np.ix_(member_indices, query_indices)] & (cosines >= threshold)
    )
    return member_indices[match_rows], query_indices[match_cols]


def _find_links_in_tile(
    tile: pa.RecordBatch, quantiser: Quantiser, search: VectorSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    n_queries = tile["entry"].null_count
    batch_size = search.rows_at_once
    for member_start, query_start in product(
        range(n_queries, len(tile), batch_size), range(0, n_queries, batch_size)
    ):
        members = tile.slice(member_start, batch_size)
        queries = tile[:n_queries].slice(query_start, batch_size)
        member_indices, query_indices = _find_links_between(
            members, queries, quantiser, search.threshold
        )
        yield member_start + member_indices, query_start + query_indices


def _summarise_core_links(indexed: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Summarise the links within each core, which tiles skip, in the same format as the tile summaries."""
    core_key = ["home", "length"]
    members = indexed.where(col("home") % 2 == 1)
    totals = scratch.stage(
        members.groupBy(core_key).agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return members.join(totals, core_key).select(
        "node", "root", col("rows") - col("copies")
    )


def _build_link_summaries(
    vectors: DataFrame, search: VectorSearchConfig, scratch: ScratchSpace
) -> DataFrame:
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], SUMMARY_SCHEMA)
    quantiser = _fit_quantiser(vectors, search)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in iter_complete_tiles(batches, _TILE):
            for tile in (batch[start:end] for start, end in pairwise(boundaries)):
                yield summarise_tile(tile, _find_links_in_tile(tile, quantiser, search))

    encoded = vectors.select(
        "node",
        "copies",
        "embedding",
        _build_index_entry(quantiser, search.threshold).alias("entry"),
    )
    indexed = scratch.stage(
        encoded.withColumns({"home": col("entry.home"), "length": size("embedding")})
    )
    return (
        _in_tiles(indexed, search)
        .mapInArrow(summarise_partition, SUMMARY_SCHEMA)
        .union(_summarise_core_links(indexed, scratch))
    )


def link_vectors(
    embeddings: DataFrame, search: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found with a double-precision cosine similarity of at least ``search.threshold``.
    ``component_id`` is the smallest id in the connected component, and rows with that id are marked as kept. Other
    input columns are ignored.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Repeated rows count as duplicates of each other. ``component_id`` is null only if
    the component has no non-null id. Empty input returns an empty result.
    """
    if not 0 < search.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = col("embedding")
    hash_key = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    keyed_df = embeddings.select(
        "vec_id", "embedding", when(_is_valid_vector(vector), hash_key).alias("key")
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        vectors = build_distinct_nodes(
            keyed_df.where("key IS NOT NULL"), "vec_id", ["embedding"], scratch
        )
        clusters = materialize(
            assign_duplicate_clusters(
                vectors, _build_link_summaries(vectors, search, scratch), scratch
            )
        )
    component_id = coalesce("class_id", "vec_id")
    return keyed_df.join(clusters, "key", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _count_query_links(queries: pa.Array, threshold: float) -> Column:
    """Count the queries linked to each ``embedding``. All queries and embeddings must have the same dimension."""
    dim = len(queries[0])
    query_vectors = _normalise_vectors(queries, dim)

    @arrow_udf("long")
    def count_links(vectors: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _normalise_vectors(vectors, dim), len(vectors) // 1024 + 1
        )
        return pa.array(
            np.concatenate(
                [(chunk @ query_vectors.T >= threshold).sum(axis=1) for chunk in chunks]
            )
        )

    return count_links("embedding")


def measure_recall(
    embeddings: DataFrame,
    linked: DataFrame,
    is_query: Column,
    search: VectorSearchConfig = VectorSearchConfig(),
) -> float:
    """Return the recall of ``linked``, a ``link_vectors`` result, on the query rows, or 1 if they have no true links.

    Rows matching ``is_query`` are compared with all rows by brute force, using one scan per block of about
    ``search.rows_at_once`` queries. Ids must be unique.
    """
    length = size("embedding")
    block = col("block")
    valid_df = embeddings.where(_is_valid_vector(col("embedding")))
    n_found = 0
    n_expected = 0
    with ScratchSpace(embeddings.sparkSession) as scratch:
        queries = scratch.stage(
            valid_df.where(is_query)
            .select("vec_id", "embedding")
            .join(linked, "vec_id")
        )
        n_blocks = queries.count() // search.rows_at_once + 1
        queries = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
        for block_id, dim, n_links in (
            queries.groupBy(block, length).sum("n_links").collect()
        ):
            batch = (
                queries.where((block == block_id) & (length == dim))
                .toArrow()["embedding"]
                .combine_chunks()
            )
            matches = valid_df.where(length == dim).select(
                _count_query_links(batch, search.threshold).alias("links")
            )
            n_found, n_expected = n_found + n_links, n_expected + matches.agg(
                F.sum("links")
            ).first()[0] - len(batch)
    return n_found / n_expected if n_expected else 1.0
