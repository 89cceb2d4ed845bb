from collections import Counter

import numpy as np
import pytest

from gustline.llm.columns import word_count
from gustline.llm.mixing import mix, plan_mix
from gustline.llm.queries import assign_schedules_round_robin
from tests.llm.corpus import (
    PYTHON_NODES,
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    extract_words,
)
from tests.support import plan_text, settings

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def test_targets_are_redistributed_and_met_with_whole_documents(spark):
    rows = (
        [(doc_id, "w " * (1 + doc_id % 9)) for doc_id in range(600)]
        + make_edge_case_rows()[:5]
        + make_edge_case_rows()[6:]
    )
    sources = [
        ("big", "big", "big", "Mid", "Mid", "small", None)[index % 7]
        for index in range(len(rows))
    ]
    sources[600] = "wordless"
    docs = documents(spark, rows, source=sources)
    planned_df = plan_mix(
        docs, assign_schedules_round_robin(docs), word_count(), 1.5, 2
    )
    actual = planned_df.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in actual:
        sizes[row.source] += len(extract_words(row.text))
        sampled_sizes[row.source] += len(extract_words(row.text)) * len(
            row.plan.positions
        )
    targets = reference_targets(
        sizes, {"Mid": 3, "big": 1, "small": 2, "wordless": 3, None: 1}, 1.5, 2
    )

    assert len(actual) == len(rows) and preserves_other_columns(actual)
    assert {row.source: row.plan.target for row in actual} == pytest.approx(targets)
    assert all(
        row.plan.source_size == sizes[row.source] and len(row.plan.positions) <= 2
        for row in actual
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 40 for source, target in targets.items()
    )
    assert sampled_sizes["small"] == 2 * sizes["small"]
    assert not PYTHON_NODES.search(plan_text(planned_df))

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_rows = plan_mix(
            docs.repartition(5),
            assign_schedules_round_robin(docs),
            word_count(),
            1.5,
            2,
        ).collect()
    assert sorted(map(repr, repartitioned_rows)) == sorted(map(repr, actual))


def test_training_order_follows_schedules(spark):
    sources = ["fading", "rising", "late", "unlisted"] * 200
    docs = documents(spark, [(doc_id, "a b") for doc_id in range(800)], source=sources)
    schedule_rows = [
        ("fading", [2.0, 0.0]),
        ("rising", [0.0, 2.0]),
        ("late", [0.0, 0.0, 4.0]),
    ]
    schedules_df = spark.createDataFrame(schedule_rows, SCHEDULE_SCHEMA)
    planned_rows = plan_mix(docs, schedules_df, word_count(), 0.75).collect()
    quantiles = (np.arange(200) + 0.5) / 200
    inverse_cdfs = {
        "fading": 1 - (1 - quantiles) ** 0.5,
        "rising": quantiles**0.5,
        "late": (1 + quantiles**0.5) / 2,
        "unlisted": [],
    }
    for source, expected in inverse_cdfs.items():
        actual = sorted(
            position
            for row in planned_rows
            if row.source == source
            for position in row.plan.positions
        )
        assert actual == pytest.approx(expected)

    mixed_df = mix(docs, schedules_df, word_count(), 0.75)
    positions_by_id = {row.doc_id: row.plan.positions for row in planned_rows}
    order = [positions_by_id[row.doc_id] for row in mixed_df.collect()]
    assert (
        mixed_df.columns == docs.columns
        and len(order) == 600
        and order == sorted(order)
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], source=[])
    assert mix(docs, assign_schedules_round_robin(docs), word_count()).collect() == []


def test_rejects_negative_weight(spark):
    schedules_df = spark.createDataFrame([("a", [1.0, -1.0])], SCHEDULE_SCHEMA)
    with pytest.raises(Exception, match="finite weights"):
        plan_mix(documents(spark, [(1, "x")], source=["a"]), schedules_df, word_count())
