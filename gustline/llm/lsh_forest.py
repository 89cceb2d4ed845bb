"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

1. Each distinct text gets a signature of one-byte MinHashes: a path of ``DEPTH`` symbols for each of ``TREES`` tries.
2. Spark sorts the leaves of every trie by path. Each leaf is compared first with leaves that share its full path,
   then with those that share progressively shorter prefixes, until the target recall is reached. Pairs already in
   the same group are skipped. Leaves with sufficiently similar signatures are merged into candidate groups.
3. Shingle sets are compared exactly within each group, so every text is shuffled once rather than once per trie.

Branches and groups of any size are split into tiles of two blocks, which bounds task memory without dropping pairs.
Large groups of near-duplicates are resolved by comparing each member with a single pivot instead of pairwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    substr,
    xxhash64,
)

from gustline.llm.arrays import (
    iter_chunks,
    offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from gustline.llm.columns import (
    document_key,
    fingerprint,
    shuffled,
    temp_column_names,
    materialize,
    text_or_empty,
)
from gustline.llm.links import (
    SUMMARY_SCHEMA,
    assign_duplicate_clusters,
    connected_components,
    build_distinct_nodes,
    summarise_tile,
    union_roots,
    iter_complete_tiles,
)
from gustline.llm.tiles import TILE_KEYS, tile_groups
from gustline.sources.folders import ScratchSpace

TREES = 32
DEPTH = 8
SYMBOLS = TREES * DEPTH

_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(SYMBOLS)], np.uint32
)
_GOLDEN_32 = np.uint32(0x9E3779B1)
_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_AT_ONCE = 4096


@dataclass(frozen=True)
class LSHForestConfig:
    """Settings for the LSH forest similarity join.

    Texts are linked if their similarity is at least ``threshold``. A pair exactly at the threshold is found with
    probability ``recall``. The three block sizes bound the work per tile; they do not change which links exist.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    block_leaves: int = 1024
    block_texts: int = 512
    block_shingles: int = 500_000

    def shortest_prefix(self) -> int:
        """Return the minimum prefix length to search: the longest that uses at most half the false-negative budget."""
        for depth in range(DEPTH, 0, -1):
            if (1 - self.threshold**depth) ** TREES <= (1 - self.recall) / 2:
                return depth
        raise ValueError(
            f"{TREES} tries cannot reach a recall of {self.recall} at similarity {self.threshold}"
        )

    def fewest_agreements(self) -> int:
        """Return how many symbols two signatures must share, using the other half of the false-negative budget."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        binomial_cdf = accumulate(
            math.comb(SYMBOLS, n) * p_match**n * p_mismatch ** (SYMBOLS - n)
            for n in range(SYMBOLS)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in binomial_cdf)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes of all texts, including duplicates, and the shingle count per text."""
    words = split_words(texts)
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    size = len(words.codes) + len(texts) * shingle_words
    padded = np.zeros(size + shingle_words, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * shingle_words] = word_hashes[
        words.codes
    ]
    window_hashes = padded[:size]
    for shift in range(1, shingle_words):
        window_hashes = (
            window_hashes ^ window_hashes >> np.uint64(29)
        ) * _GOLDEN_64 + padded[shift : size + shift]
    counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    return (
        window_hashes[
            concat_ranges(offsets(words.per_text + shingle_words)[:-1], counts)
        ],
        counts,
    )


def _compute_sketch(shingle_words: int) -> Column:
    @arrow_udf("signature binary, shingles long")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sketches = []
        for chunk in iter_chunks(texts, 1 << 18):
            shingles, counts = _hash_shingles(chunk, shingle_words)
            hashes, starts = (shingles >> np.uint64(32)).astype(np.uint32), offsets(
                counts
            )[:-1][counts > 0]
            minhashes = np.array(
                [
                    np.minimum.reduceat(hashes * multiplier, starts)
                    for multiplier in _MULTIPLIERS
                ]
            )
            symbols = np.zeros((len(chunk), SYMBOLS), np.uint8)
            symbols[counts > 0] = (minhashes.T * _GOLDEN_32) >> 24
            signatures = pa.array(map(bytes, symbols), pa.binary())
            sketches.append(
                pa.StructArray.from_arrays(
                    [signatures, counts], ["signature", "shingles"]
                )
            )
        return pa.concat_arrays(sketches)

    return sketch_udf(text_or_empty())


def _to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(-1, width)


def _group_leaves_by_prefix(
    paths: np.ndarray,
    signatures: np.ndarray,
    tile_offsets: np.ndarray,
    min_prefix_length: int,
    min_matches: int,
) -> np.ndarray:
    """Group sorted leaves by comparing neighbors, from the longest common prefix down to ``min_prefix_length``."""
    prefix_lengths = np.r_[
        0, np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1), 0
    ]
    prefix_lengths[tile_offsets] = 0
    roots = np.arange(len(paths))
    next_neighbor = np.arange(1, len(paths) + 1)
    for depth in range(DEPTH, min_prefix_length - 1, -1):
        subtree_offsets = np.flatnonzero(prefix_lengths < depth)
        subtree_ends = np.repeat(subtree_offsets[1:], np.diff(subtree_offsets))
        leaves = np.flatnonzero(next_neighbor < subtree_ends)
        while leaves.size:
            unmerged = leaves[roots[leaves] != roots[next_neighbor[leaves]]]
            match_counts = np.bitwise_count(
                (signatures[unmerged] == signatures[next_neighbor[unmerged]]).view(
                    np.uint64
                )
            )
            candidates = unmerged[
                match_counts.sum(axis=1, dtype=np.uint16) >= min_matches
            ]
            roots = union_roots(roots, candidates, next_neighbor[candidates])
            next_neighbor[leaves] += 1
            leaves = leaves[next_neighbor[leaves] < subtree_ends[leaves]]
    return roots


def _find_candidate_groups(
    texts: DataFrame, forest: LSHForestConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that has at least one candidate match in the forest."""
    min_prefix_length = forest.shortest_prefix()
    min_matches = forest.fewest_agreements()

    def path_prefix(length: int) -> Column:
        return substr("signature", col("tree") * DEPTH + 1, lit(length))

    def find_candidate_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, tile_offsets in iter_complete_tiles(batches, TILE_KEYS):
            paths = _to_byte_matrix(rows["path"], DEPTH)
            signatures = _to_byte_matrix(rows["signature"], SYMBOLS)
            nodes = rows["node"].to_pandas()
            roots = nodes.groupby(
                _group_leaves_by_prefix(
                    paths, signatures, tile_offsets, min_prefix_length, min_matches
                )
            ).transform("min")
            yield pa.record_batch({"node": nodes, "root": roots}).filter(
                pa.array(nodes != roots)
            )

    def matches_pivot(panel: pa.RecordBatch, leaves: pa.RecordBatch) -> np.ndarray:
        panel_signatures = _to_byte_matrix(panel["signature"], SYMBOLS)
        medoid = panel_signatures[
            (panel_signatures[:, None] == panel_signatures).sum(axis=(1, 2)).argmax()
        ]
        return (_to_byte_matrix(leaves["signature"], SYMBOLS) == medoid).sum(
            axis=1
        ) >= min_matches

    # A branch holds the leaves that share a minimum-length prefix. Its id modulo TREES is the trie index.
    branch_id = shiftright(xxhash64(path_prefix(min_prefix_length)), 16) * TREES + col(
        "tree"
    )
    texts_by_tree = texts.withColumn("tree", explode(sequence(lit(0), lit(TREES - 1))))
    leaves = texts_by_tree.select(
        "node", branch_id.alias("group"), lit(1).cast("long").alias("load")
    )
    node_signatures = texts.select("node", "signature")
    tiles, cores = tile_groups(
        leaves, node_signatures, forest.block_leaves, matches_pivot, scratch
    )
    with_paths = tiles.withColumn(
        "tree", pmod("group", lit(TREES)).cast("int")
    ).withColumn("path", path_prefix(DEPTH))
    links = with_paths.sortWithinPartitions(*TILE_KEYS, "path").mapInArrow(
        find_candidate_links, "node long, root long"
    )
    if cores is not None:
        links = links.union(cores)
    return connected_components(links, scratch).toDF("node", "group")


def _jaccard_similarities(
    sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Compute exact Jaccard similarities between two slices of ``sets`` by multiplying their incidence matrices."""
    sizes = np.array([len(members) for members in sets])
    columns, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(columns) > 1
    rows = parent_indices(sizes)[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersection_sizes = np.zeros((len(sizes[left]), len(sizes[right])))
    n_shared = is_shared.sum()
    for start in range(0, n_shared, _COLUMNS_AT_ONCE):
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_AT_ONCE)
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_AT_ONCE, n_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (
        sizes[left, None] + sizes[None, right] - intersection_sizes
    )


def _build_shingle_sets(texts: pa.Array, forest: LSHForestConfig) -> list[np.ndarray]:
    shingles, counts = _hash_shingles(texts, forest.shingle_words)
    return [pd.unique(shingles[start:end]) for start, end in pairwise(offsets(counts))]


def _verify_tile(tile: pa.RecordBatch, forest: LSHForestConfig) -> pa.RecordBatch:
    shingle_sets = _build_shingle_sets(tile["text"], forest)
    if tile["low"][0] == tile["high"][0]:
        left, right = np.nonzero(
            np.triu(
                _jaccard_similarities(shingle_sets, slice(None), slice(None))
                >= forest.threshold,
                1,
            )
        )
    else:
        block_boundary = np.searchsorted(
            tile["block"].to_numpy(), tile["high"][0].as_py()
        )
        left, right = np.nonzero(
            _jaccard_similarities(
                shingle_sets, slice(block_boundary), slice(block_boundary, None)
            )
            >= forest.threshold
        )
        right += block_boundary
    return summarise_tile(tile, [(left, right)])


def _find_near_pivot(
    panel: pa.RecordBatch,
    members: pa.RecordBatch,
    forest: LSHForestConfig,
    count_links: bool,
) -> np.ndarray:
    """Return a mask of the members guaranteed to share a cluster and, with ``count_links``, to be pairwise linked."""

    def similarity_to(pivot: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        return _jaccard_similarities([pivot, *sets], slice(1), slice(1, None))[0]

    panel_sets = _build_shingle_sets(panel["text"], forest)
    member_sets = _build_shingle_sets(members["text"], forest)
    shingles, doc_frequencies = np.unique(
        np.concatenate(panel_sets), return_counts=True
    )
    # The majority shingles approximate the original text, which is about half as far from a copy as another copy is.
    consensus = shingles[2 * doc_frequencies > len(panel_sets)]
    if count_links:
        # Jaccard distance is a metric, so any two texts within half the allowed distance of a third set are linked.
        return similarity_to(consensus, member_sets) >= (1 + forest.threshold) / 2
    return (
        similarity_to(
            panel_sets[similarity_to(consensus, panel_sets).argmax()], member_sets
        )
        >= forest.threshold
    )


def _verify_candidates(
    docs: DataFrame,
    members: DataFrame,
    forest: LSHForestConfig,
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_offsets in iter_complete_tiles(batches, TILE_KEYS):
            yield pa.concat_batches(
                [
                    _verify_tile(rows[start:end], forest)
                    for start, end in pairwise(tile_offsets)
                ]
            )

    join_key = struct(
        col("first_id").alias("id"), col("key").alias("fingerprint")
    ).alias("document")
    candidates = members.select(join_key, "node", "copies", "group", "shingles").hint(
        "shuffle_hash"
    )
    matched_docs = docs.select(document_key().alias("document"), "text").join(
        candidates, "document"
    )
    candidate_texts = scratch.stage(
        matched_docs.dropDuplicates(["document"]).drop("document")
    )

    capacity = forest.block_shingles
    load = least(
        greatest("shingles", lit(math.ceil(capacity / forest.block_texts))),
        lit(capacity),
    )
    loads = candidate_texts.select("node", "group", load.alias("load"))
    payloads = candidate_texts.select("node", "copies", "text")
    near_pivot = partial(_find_near_pivot, forest=forest, count_links=count_links)
    tiles, cores = tile_groups(loads, payloads, capacity, near_pivot, scratch)
    summaries = tiles.sortWithinPartitions(*TILE_KEYS, "block").mapInArrow(
        verify_partition, SUMMARY_SCHEMA
    )
    if cores is None:
        return summaries
    core_members = cores.join(payloads.drop("text"), "node")
    with_core_sizes = core_members.join(
        core_members.groupBy("root").agg(F.sum("copies").alias("rows")), "root"
    )
    return summaries.union(
        with_core_sizes.select("node", "root", col("rows") - col("copies"))
    )


def _cluster_documents(
    docs: DataFrame, forest: LSHForestConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id, ``key`` and ``shingles`` count, and ``assign_duplicate_clusters`` for non-blank texts.

    Disabling ``count_links`` produces the same clusters more cheaply, but ``n_links`` may be an overestimate.
    """
    sketch = _compute_sketch(forest.shingle_words)
    sketches = docs.select(
        "doc_id", fingerprint(text_or_empty()).alias("key"), sketch.alias("sketch")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        rows = scratch.stage(sketches.select("doc_id", "key", "sketch.*"))
        distinct_texts = build_distinct_nodes(
            rows.where("shingles > 0"), "doc_id", ["signature", "shingles"], scratch
        )
        members = distinct_texts.join(
            shuffled(_find_candidate_groups(distinct_texts, forest, scratch)), "node"
        )
        summaries = _verify_candidates(docs, members, forest, count_links, scratch)
        return materialize(rows.drop("signature")), materialize(
            assign_duplicate_clusters(distinct_texts, summaries, scratch)
        )


def jaccard_join(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row. Other columns are ignored.

    ``n_links`` counts the other rows, including exact duplicates, with similarity of at least ``forest.threshold``.
    ``class_id`` is the smallest id in the row's cluster (connected component). Words are case-sensitive and split
    on ASCII whitespace. Shingles are compared by their 64-bit hashes.

    Texts are never truncated. A text shorter than one shingle gets a single shingle of all its words; a null or
    blank text has no links. Repeated rows count as duplicates of each other. ``class_id`` is null only if every id
    in the cluster is null. Empty input produces an empty result.
    """
    rows, clusters = _cluster_documents(docs, forest, count_links=True)
    return rows.join(shuffled(clusters), "key", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` cluster, preserving all columns.

    Null and blank texts are kept. Rows with the same id and text are deduplicated to one arbitrary row.
    """
    rows, clusters = _cluster_documents(docs, forest, count_links=False)
    retained = (
        clusters.where("leads")
        .select("first_id", "key")
        .union(rows.where("shingles = 0").select("doc_id", "key"))
    )
    (join_key,) = temp_column_names(docs, "document")
    retained_keys = shuffled(
        retained.toDF("id", "fingerprint").select(
            struct("id", "fingerprint").alias(join_key)
        )
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(retained_keys, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )
