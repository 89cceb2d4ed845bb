"""Test the built-in reports and the pipeline on the sample corpus against pure-Python reference implementations."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from gustline.llm import queries
from gustline.llm.bpe import SPLIT_PATTERN
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    generate_prose,
    extract_words,
)
from tests.llm.test_language_model import reference_baseline_scores
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import reference_duplicate_clusters
from tests.llm.test_personal_data import reference_seed_spans
from tests.llm.test_quality import reference_quality_counts, generate_corrupted_text


@pytest.fixture(scope="module")
def report(spark, data_root):
    """Return a function that runs a report and pairs each result row with its labelled source document."""

    def run_report(query, scale: str = "sf0.01"):
        data_dir = f"{data_root}/{scale}"
        labels = {
            row["doc_id"]: row["quality"]
            for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        }
        docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        docs_by_id = {
            doc["doc_id"]: doc | {"label": labels.get(doc["doc_id"])} for doc in docs
        }
        rows = query(spark, data_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
        return [(row, docs_by_id[row.doc_id]) for row in rows]

    return run_report


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc: dict) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % 5


def test_bpe_round_trip(report, ranks):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, doc in report(queries.bpe_round_trip):
        token_ids = reference_encoding.encode_ordinary(doc["text"])
        assert row[1:] == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(doc["text"]),
        )


def test_curriculum_mix(report):
    results = report(queries.curriculum_mix)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row, doc in results:
        source_sizes[doc["source"]] += len(extract_words(doc["text"]))
        sampled_sizes[doc["source"]] += row.taken
    targets = reference_targets(
        source_sizes,
        {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(source_sizes))},
        1.5,
        2,
    )
    assert {row.source: row.target for row, _ in results} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row, _ in results if row.source == source) / 2
        )


def test_balanced_shards(report):
    results = report(queries.balanced_shards)
    shard_sizes = Counter()
    for row, doc in results:
        assert (row.size, row.text_crc32) == (
            len(doc["text"].encode()) + 16,
            zlib.crc32(doc["text"].encode()),
        )
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40)
        <= max(row.size for row, _ in results)
        for shard in range(40)
    )


def test_secret_spans(report):
    results = report(queries.secret_spans)
    assert all(
        row.n_assign == doc["text"].lower().count('token = "') for row, doc in results
    )
    assert any(row.n_hex for row, _ in results) and all(
        row.base_sha256 == sha256(row.spans) for row, _ in results
    )


def test_near_duplicate_texts(report):
    results = report(queries.near_duplicate_texts, "sf0.001")
    expected = reference_duplicate_clusters(
        [(doc["doc_id"], doc["text"]) for _, doc in results]
    )
    assert [(row.doc_id, row.n_links, row.class_id) for row, _ in results] == expected


def test_quality_scores(report):
    results = report(queries.quality_scores)
    assert all(
        row.held_out == (assign_fold(doc) == 0) and row.predicted == (row.score >= 0.3)
        for row, doc in results
    )
    is_correct = [
        row.predicted == doc["label"]
        for row, doc in results
        if row.held_out and doc["label"] is not None
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_language_model_scores(report):
    results = report(queries.language_model_scores)
    expected = reference_baseline_scores(
        [doc["text"] for _, doc in results if assign_fold(doc) != 1],
        [doc["text"] for _, doc in results],
    )
    for (row, _), baseline in zip(results, expected):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(baseline)
    assert {row.train_tokens for row, _ in results} == {
        sum(row.n_tokens for row, _ in results if not row.held_out)
    }


def test_personal_data_spans(report):
    for row, doc in report(queries.personal_data_spans):
        seed_spans = reference_seed_spans(doc["text"])
        assert row.base_sha256 == sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in seed_spans)
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(seed_spans)


def test_quality_verdicts(report):
    for row, doc in report(queries.quality_verdicts):
        assert row.asDict().items() >= reference_quality_counts(doc["text"]).items()
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert doc["label"] != 1 or row.kept != row.base_failed


def test_each_pipeline_stage_applies_its_transformation(spark, scratch, tmp_path):
    # The password is fake test data.
    rows = [
        (n, generate_corrupted_text(n) if n % 4 == 0 else generate_prose(n))
        for n in range(120)
    ]
    rows += [
        (200, generate_prose(1)),
        (201, generate_prose(2) + " more"),
        (202, generate_prose(202) + " password=madeupword"),
        *make_edge_case_rows(),
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 != 0)) for n in range(100)], "doc_id long, quality int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = input_docs = documents(
        spark, rows, source=[("a", "b", None)[n % 3] for n in range(len(rows))]
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        docs = scratch.stage(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in result) for result in results
    )

    assert {n for n in range(120) if n in filtered} == {n for n in range(120) if n % 4}
    assert (
        filtered - deduplicated == {200: 1, 201: 1, 9007: 1}
        and redacted == deduplicated
    )
    assert [row.doc_id for row in results[2] if "[REDACTED]" in (row.text or "")] == [
        202
    ]
    assert 2 in mixed.values() and all(
        count <= 2 * deduplicated[doc_id] for doc_id, count in mixed.items()
    )
    assert (
        encoded == mixed
        and all(row.n_tokens for row in results[4])
        and preserves_other_columns(results[4])
    )


def test_pipeline_handles_empty_tables(spark, data_root, tmp_path):
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data_root}/sf0.001/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
