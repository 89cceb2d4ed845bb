import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gustline.llm.columns import materialize
from gustline.llm.quality_classifier import fit_rule_ensemble, lasso_logistic
from gustline.llm.quality_rules import apply_rules, calibrate, rate_is_below
from gustline.llm.text_statistics import text_counts
from tests.llm.corpus import (
    PYTHON_NODES,
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    generate_prose,
    extract_words,
)
from tests.support import plan_text


def reference_quality_counts(text: str | None) -> dict[str, int]:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted prose for tests."""
    text = generate_prose(seed)
    return (
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        text.replace(" ", " | "),
    )[seed % 3]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            n,
            (
                generate_corrupted_text(n)
                if n % 7 == 0
                else generate_prose(n, 50 + n % 90)
            ),
        )
        for n in range(900)
    ]
    docs = documents(
        spark,
        rows,
        lang=["rare" if n < 30 else ("en", None)[n % 2] for n in range(900)],
    )
    label = (col("doc_id") % 7 != 0).cast("int")
    return materialize(
        docs.select(
            "doc_id", "lang", text_counts().alias("counts"), label.alias("label")
        )
    )


def test_text_counts_match_reference(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "é#", "\n", "\n", " ", "\r"], k=n % 40)))
        for n in range(400)
    ]
    for row in (
        documents(spark, rows + make_edge_case_rows())
        .select("text", text_counts().alias("counts"))
        .collect()
    ):
        assert row.counts.asDict().items() >= reference_quality_counts(row.text).items()
        assert row.counts.n_distinct_words == len(set(extract_words(row.text)))


def test_lasso_meets_optimality_conditions_and_drops_noise_features():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(4000, bool), rng.random((4000, 12)) < 0.4])
    labels = (
        rng.random(4000)
        < 1 / (1 + np.exp(1 - 3.0 * features[:, 1] + 2.0 * features[:, 2]))
    ).astype(float)
    weights = lasso_logistic(features, labels, 0.015)
    gradient = features.T @ (1 / (1 + np.exp(-(features @ weights))) - labels) / 4000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.015, 0.015], abs=1e-3)
        and np.abs(gradient[3:]).max() <= 0.015
    )


def test_small_compiled_rule_ensemble_classifies_holdout_texts(spark, labelled):
    model = fit_rule_ensemble(labelled.where("doc_id < 600"), max_examples=500)
    scored_df = labelled.where("doc_id >= 600").select(
        "label", model.score(col("counts")).alias("score")
    )
    assert all(round(row.score) == row.label for row in scored_df.collect())
    assert 0 < len(model.describe()) <= 10 and not PYTHON_NODES.search(
        plan_text(scored_df)
    )
    assert model == fit_rule_ensemble(
        labelled.where("doc_id < 600").repartition(3), max_examples=500
    )
    assert all(
        0 < score < 1
        for (score,) in documents(spark, make_edge_case_rows())
        .select(model.score(text_counts()))
        .collect()
    )


@pytest.mark.parametrize("label, score", [(None, 0.5), (1, 901 / 902), (0, 1 / 902)])
def test_score_is_constant_without_both_label_classes(labelled, label, score):
    model = fit_rule_ensemble(labelled.withColumn("label", lit(label).cast("int")))
    assert labelled.select(model.score(col("counts"))).first()[0] == pytest.approx(
        score
    )


def test_binomial_test_is_exact():
    for trials in (0, 1, 58, 59, 400):
        for failures in range(min(trials, 30) + 1):
            p_value = sum(
                math.comb(trials, n) * 0.05**n * 0.95 ** (trials - n)
                for n in range(failures + 1)
            )
            assert rate_is_below(failures, trials, 0.05, 0.05) == (p_value <= 0.05)


def test_calibrated_rules_reject_low_quality_text_only_in_strata_with_enough_labels(
    spark, labelled
):
    cutoffs_df = calibrate(labelled, "lang")
    assert {row.stratum: bool(row.leniency) for row in cutoffs_df.collect()} == {
        "en": True,
        None: True,
        "rare": False,
    }
    for row in apply_rules(labelled, col("counts"), "lang", cutoffs_df).collect():
        assert (
            row.kept == (row.label == 1 or row.lang == "rare") == (not row.broken_rules)
        )

    rows = [
        *make_edge_case_rows(),
        (1, "same words again " * 40),
        (2, generate_corrupted_text(1)),
    ]
    actual = apply_rules(
        documents(spark, rows, lang=["unseen"] * len(rows)),
        text_counts(),
        "lang",
        cutoffs_df,
    ).collect()
    assert [row.kept for row in actual] == [False] * 5 + [True] * 5 + [
        False,
        True,
    ] and preserves_other_columns(actual)


def test_calibration_bounds_false_rejections_per_stratum(spark):
    # 10% of the good "code" texts have the same symbol density as the bad ones; none of the good "plain" texts do.
    doc_keys = [(lang, n) for lang in ("code", "plain") for n in range(400)]
    rows = [
        (
            n,
            (
                generate_corrupted_text(3 * n + 1)
                if n < (220 if lang == "code" else 200)
                else generate_prose(n)
            ),
        )
        for lang, n in doc_keys
    ]
    docs = documents(spark, rows, lang=[lang for lang, _ in doc_keys])
    label = (col("doc_id") >= 200).cast("int")
    holdout_df = materialize(
        docs.select("lang", text_counts().alias("counts"), label.alias("label"))
    )
    actual = apply_rules(
        holdout_df, col("counts"), "lang", calibrate(holdout_df, "lang")
    ).collect()
    assert [row.label for row in actual if not row.kept and row.lang == "plain"] == [
        0
    ] * 200
    assert sum(row.label for row in actual if not row.kept) <= 3


def test_empty_input_returns_no_rows(labelled):
    empty_df = labelled.limit(0)
    assert (
        apply_rules(
            empty_df, col("counts"), "lang", calibrate(empty_df, "lang")
        ).collect()
        == []
    )
    assert (
        empty_df.select(fit_rule_ensemble(empty_df).score(col("counts"))).collect()
        == []
    )
