import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from gustline.llm import lsh_forest, vector_duplicates
from gustline.llm.links import connected_components
from gustline.llm.lsh_forest import LSHForestConfig, drop_near_duplicates, jaccard_join
from gustline.llm.quantiser import train_quantiser
from gustline.llm.queries import near_duplicate_vectors, read
from gustline.llm.vector_duplicates import (
    VectorSearchConfig,
    link_vectors,
    measure_recall,
)
from tests.llm.corpus import (
    reference_connected_components,
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    generate_prose,
    extract_words,
)
from tests.support import plan_text, settings

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}


def reference_duplicate_clusters(rows: list[tuple]) -> list[tuple]:
    word_lists = [extract_words(text) for _, text in rows]
    shingle_sets = [
        {hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1)) if words}
        for words in word_lists
    ]
    adjacency = [
        [
            4 * len(a) <= 5 * len(b) and 9 * len(a & b) >= 4 * (len(a) + len(b)) > 0
            for b in shingle_sets
        ]
        for a in shingle_sets
    ]
    return reference_connected_components([doc_id for doc_id, _ in rows], adjacency)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = extract_words(text)
    rng = random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_tiled_jaccard_join_matches_brute_force(spark):
    chain_words = extract_words(generate_prose(2, 400))
    texts = [apply_random_edits(generate_prose(1, 150), n % 5, n) for n in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        generate_prose(3, 60) + " " + generate_prose(100 + n, 10 + n) for n in range(40)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g h i j k",
        "one ",
        "one two",
        " ",
        None,
    ]
    ids = random.Random(0).sample(range(1000), len(texts))
    rows = [
        *zip(ids, texts),
        *make_edge_case_rows(),
        (9100, apply_random_edits(generate_prose(9006, 30_000), 100, 0)),
    ]
    with settings(spark, SMALL_BATCH_CONF):
        result_df = jaccard_join(
            documents(spark, rows),
            LSHForestConfig(block_leaves=16, block_texts=16, block_shingles=20_000),
        )
    assert Counter(
        (row.doc_id, row.n_links, row.class_id) for row in result_df.collect()
    ) == Counter(reference_duplicate_clusters(rows))


def test_jaccard_join_does_not_broadcast_corpus_sized_data(spark, written_plans):
    rows = [(n, apply_random_edits(generate_prose(1, 150), 1, n)) for n in range(3)]
    result_df = jaccard_join(documents(spark, rows))
    assert written_plans and not any(
        "Broadcast" in plan for plan in (*written_plans, plan_text(result_df))
    )
    assert Counter(
        (row.doc_id, row.n_links, row.class_id) for row in result_df.collect()
    ) == Counter(reference_duplicate_clusters(rows))


def test_link_counts_are_exact_in_dense_near_duplicate_cluster(spark):
    texts = [
        apply_random_edits(generate_prose(1, 400), 1 if n % 8 else n // 8, n)
        for n in range(120)
    ]
    rows = list(enumerate(texts + texts[:20]))
    result_df = jaccard_join(
        documents(spark, rows), LSHForestConfig(block_leaves=16, block_texts=16)
    )
    assert Counter(
        (row.doc_id, row.n_links, row.class_id) for row in result_df.collect()
    ) == Counter(reference_duplicate_clusters(rows))


def test_weakly_linked_cluster_needs_no_tiles(spark, monkeypatch):
    original_tile_groups = lsh_forest.tile_groups
    tile_counts = []

    def spy_tile_groups(*args):
        tiling = original_tile_groups(*args)
        if "text" in tiling.tiles.columns:
            tile_counts.append(tiling.tiles.count())
        return tiling

    monkeypatch.setattr(lsh_forest, "tile_groups", spy_tile_groups)
    rows = [(n, apply_random_edits(generate_prose(1, 400), 4, n)) for n in range(150)]
    actual = jaccard_join(
        documents(spark, rows), LSHForestConfig(block_texts=16)
    ).collect()
    assert sorted(
        (row.doc_id, row.n_links, row.class_id) for row in actual
    ) == reference_duplicate_clusters(rows)
    assert tile_counts == [0]


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (5, generate_prose(1, 200)),
        (3, apply_random_edits(generate_prose(1, 200), 1, 0)),
        (None, generate_prose(1, 200)),
        (4, generate_prose(2)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    actual = deduplicated_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        {rows[1], rows[3], *make_edge_case_rows()}
    )
    assert deduplicated_df.columns == docs.columns and preserves_other_columns(actual)


def test_deduplicates_large_cluster_and_keeps_rows_below_threshold(spark):
    rows = [
        (n, apply_random_edits(generate_prose(1, 400), 3 if n % 10 else 10, n))
        for n in range(80)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), LSHForestConfig(block_leaves=16, block_texts=16)
    )
    expected = {class_id for _, _, class_id in reference_duplicate_clusters(rows)}
    assert (
        sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(expected)
        and 1 < len(expected) < 10
    )


def test_higher_recall_shortens_matched_prefix():
    assert [
        LSHForestConfig(recall=recall).shortest_prefix()
        for recall in (0.9, 0.999, 0.99999)
    ] == [8, 6, 5]
    with pytest.raises(ValueError, match="recall"):
        LSHForestConfig(threshold=0.1).shortest_prefix()


def test_chain_and_star_graphs_each_form_one_component(spark, scratch):
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(500, n) for n in range(100, 140)]
        + [(900, 900)]
    )
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, root long"), scratch
        ).collect()
    )
    assert (
        sorted(Counter(components.values()).values()) == [13, 41]
        and components[0] == components[12] != components[500]
    )


def generate_unit_vectors(count: int, seed: int, dim: int = 30) -> np.ndarray:
    vectors = np.random.default_rng(seed).standard_normal((count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(unit_vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    orthogonal = generate_unit_vectors(len(unit_vectors), seed, unit_vectors.shape[1])
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def collect_vector_components(
    spark, ids: list, vectors: list, config: VectorSearchConfig = VectorSearchConfig()
) -> list[tuple]:
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    vectors_df = (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(dict.fromkeys(("key", "node", "kept"), lit("mine")))
    )
    rows = link_vectors(vectors_df, config).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return [(row.vec_id, row.n_links, row.component_id) for row in rows]


def test_index_finds_pairs_just_above_threshold_and_none_below(spark):
    base_vectors = generate_unit_vectors(1200, 0)
    vectors = np.vstack(
        [
            base_vectors,
            7 * rotate_vectors(base_vectors[:600], 0.900001, 1),
            rotate_vectors(base_vectors[600:], 0.899999, 2),
        ]
    )
    link_counts = {
        vec_id: n_links
        for vec_id, n_links, _ in collect_vector_components(
            spark, list(range(2400)), list(vectors)
        )
    }
    assert all(
        link_counts[n] == link_counts[1200 + n] <= (n < 600) for n in range(1200)
    )
    assert sum(link_counts.values()) >= 0.95 * 1200


def test_many_inverted_lists_meet_recall_target_on_high_dimensional_holdout():
    config = VectorSearchConfig()
    holdout = generate_unit_vectors(1000, 2, 384)
    quantiser = train_quantiser(
        generate_unit_vectors(8192, 1, 384),
        256,
        config.threshold,
        config.recall,
        config.seed,
    )
    left_lists, right_lists = (
        quantiser.encode(vectors)[0]
        for vectors in (holdout, rotate_vectors(holdout, 0.900001, 3))
    )
    is_candidate = (left_lists == right_lists[:, :1]).any(axis=1) | (
        right_lists == left_lists[:, :1]
    ).any(axis=1)
    assert is_candidate.mean() >= config.recall


def test_full_recall_probes_every_list():
    quantiser = train_quantiser(generate_unit_vectors(2000, 1, 32), 64, 0.9, 1.0, 0)
    assert quantiser.probes == len(quantiser.centroids) == 64


def test_recall_is_measured_against_brute_force(spark, data_root):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.1]),
        (2, [9.0, -1.0]),
        (3, [0.0, 1.0]),
        (4, None),
        (50, [1.0, 0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(1)
    partial_links_df = vectors_df.select(
        "vec_id", (col("vec_id") < 2).cast("long").alias("n_links")
    )
    is_query = col("vec_id") % 50 == 0
    data_dir = f"{data_root}/sf0.001"
    assert measure_recall(vectors_df, partial_links_df, is_query) == 0.5
    assert (
        measure_recall(
            read(spark, data_dir, "embeddings"),
            near_duplicate_vectors(spark, data_dir),
            is_query,
        )
        >= 0.9
    )


def test_link_counts_are_exact_when_skewed_list_is_tiled(spark):
    cluster = rotate_vectors(np.tile(generate_unit_vectors(1, 0), (150, 1)), 0.99, 1)
    vectors = np.vstack([cluster, cluster[:20], generate_unit_vectors(200, 2)])
    ids = random.Random(0).sample(range(1000), len(vectors))
    with settings(spark, SMALL_BATCH_CONF):
        actual = collect_vector_components(
            spark,
            ids,
            list(vectors),
            VectorSearchConfig(recall=1.0, block_members=16, block_visitors=64),
        )
    assert sorted(actual) == sorted(
        reference_connected_components(ids, vectors @ vectors.T >= 0.9)
    )


def test_links_across_cluster_core_boundary_are_counted_once(spark):
    centre = np.tile(generate_unit_vectors(1, 0), (40, 1))
    shells = [
        rotate_vectors(centre, cosine, seed)
        for seed, cosine in enumerate((0.999, 0.99, 0.975, 0.95, 0.91), 1)
    ]
    extrapolated = 3 * shells[2] - 2 * centre
    vectors = np.vstack(
        [
            *shells,
            shells[0][:5],
            extrapolated / np.linalg.norm(extrapolated, axis=1, keepdims=True),
        ]
    )
    vectors = np.vstack([vectors, generate_unit_vectors(100, 9)])
    ids = list(range(len(vectors)))
    config = VectorSearchConfig(
        recall=1.0, block_members=32, block_visitors=64, rows_at_once=11
    )
    assert sorted(
        collect_vector_components(spark, ids, list(vectors), config)
    ) == reference_connected_components(ids, vectors @ vectors.T >= 0.9)


def test_shuffle_size_is_linear_for_dense_cluster(spark, monkeypatch):
    original_in_tiles = vector_duplicates._in_tiles
    shuffle_row_counts = []

    def spy_in_tiles(indexed_df, config):
        shuffle_row_counts.append(original_in_tiles(indexed_df, config).count())
        return original_in_tiles(indexed_df, config)

    monkeypatch.setattr(vector_duplicates, "_in_tiles", spy_in_tiles)
    vectors = np.vstack(
        [
            rotate_vectors(np.tile(generate_unit_vectors(1, 0), (3000, 1)), 0.99, 1),
            generate_unit_vectors(5, 2),
        ]
    )
    actual = collect_vector_components(
        spark,
        list(range(3005)),
        list(vectors),
        VectorSearchConfig(block_members=16, block_visitors=64),
    )
    assert sorted(actual) == [(n, 2999, 0) for n in range(3000)] + [
        (n, 0, n) for n in range(3000, 3005)
    ]
    assert shuffle_row_counts[0] < 2 * len(vectors)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300, 1e299],
        [1.0, 0.0, 0.0, 0.0, 0.1],
        [1.0, 0.0, 0.0, 0.0, 0.2],
        [-1.0, 0.0],
    ]
    actual = collect_vector_components(
        spark, [*range(12), 20, 20, None, 30, 31, 40], invalid_vectors + valid_vectors
    )
    expected = [
        (20, 2, 20),
        (20, 2, 20),
        (None, 2, 20),
        (30, 1, 30),
        (31, 1, 30),
        (40, 0, 40),
    ]
    assert Counter(actual) == Counter([(n, 0, n) for n in range(12)] + expected)


def test_lookup_distance_error_is_bounded_by_quantisation_error():
    vectors = np.pad(generate_unit_vectors(1500, 0), ((0, 0), (0, 2)))
    quantiser = train_quantiser(vectors, 4, 0.9, 0.9, 0)
    list_ids, codes, errors = quantiser.encode(vectors)
    in_first_list = list_ids[:, 0] == 0
    exact_distances = np.linalg.norm(
        vectors[in_first_list, None] - vectors[None, :50], axis=2
    )
    approx_distances = np.sqrt(
        quantiser.distances(0, codes[in_first_list], vectors[:50]).clip(0)
    )
    assert (
        np.abs(approx_distances - exact_distances) <= errors[in_first_list, None] + 1e-4
    ).all() and errors.mean() < 0.35


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert collect_vector_components(spark, [], []) == []
