import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm.arrays import split_words
from gustline.llm.language_model import score_texts, train_language_model
from gustline.llm.subwords import (
    Alphabet,
    Lexicon,
    SubwordEncoder,
    build_context_windows,
)
from gustline.llm.transformer import (
    CONTEXT_LENGTH,
    OVERLAP,
    STRIDE,
    VOCAB_SIZE,
    Transformer,
    init_weights,
    prior_logits,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    extract_words,
)


def tokens_of(text: str | None) -> list:
    return [
        *extract_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        None,
    ]


def reference_baseline_scores(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[t] + 0.5) / total) for t in tokens),
        )
        for tokens in map(tokens_of, texts)
    ]


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return Transformer(
        rng.normal(0, 0.3, len(init_weights(0))), prior_logits(rng.random(VOCAB_SIZE))
    )


def test_gradient_matches_finite_differences_in_every_layer(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(VOCAB_SIZE, size=(3, CONTEXT_LENGTH + 1))
    loss_mask = rng.random((3, STRIDE)) < 0.8
    gradients = Transformer(network.gradient(windows, loss_mask), network.prior).layers
    for name, layer in network.layers.items():
        perturbation = rng.normal(0, 1e-6, layer.shape)
        losses = []
        for sign in (1, -1):
            layer += sign * perturbation
            losses.append(-network.log_probabilities(windows)[loss_mask].mean())
            layer -= sign * perturbation
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-4
        )


def test_predictions_are_causal_and_sum_to_one(network):
    windows = np.tile(
        np.random.default_rng(2).integers(VOCAB_SIZE, size=CONTEXT_LENGTH + 1),
        (VOCAB_SIZE, 1),
    )
    windows[:, OVERLAP + 6] = np.arange(VOCAB_SIZE)
    probs = np.exp(network.log_probabilities(windows))
    assert np.allclose(probs[:, :5], probs[0, :5]) and not np.allclose(
        probs[:, -1], probs[0, -1]
    )
    assert probs[:, 5].sum() == pytest.approx(1)


def test_float32_approximation_is_close_to_float64(network):
    float32_model = Transformer(network.weights.astype(np.float32), network.prior)
    windows = np.random.default_rng(3).integers(
        VOCAB_SIZE, size=(200, CONTEXT_LENGTH + 1)
    )
    errors = float32_model.log_probabilities(windows) - network.log_probabilities(
        windows
    )
    assert np.abs(errors).max() < 0.15 and abs(errors.mean()) < 0.002
    exact_grad, approx_grad = (
        model.gradient(windows, np.ones((200, STRIDE), bool))
        for model in (network, float32_model)
    )
    assert np.linalg.norm(approx_grad - exact_grad) < 0.02 * np.linalg.norm(exact_grad)


@pytest.mark.parametrize("scale", [1, 4, 100])
def test_float32_predictions_stay_causal_and_normalised_with_large_weights(
    network, scale
):
    float32_model = Transformer(
        (scale * network.weights).astype(np.float32), network.prior
    )
    windows = np.tile(
        np.random.default_rng(4).integers(VOCAB_SIZE, size=CONTEXT_LENGTH + 1),
        (VOCAB_SIZE, 1),
    )
    windows[:, OVERLAP + 6] = np.arange(VOCAB_SIZE)
    log_probs = float32_model.log_probabilities(windows)
    assert np.isfinite(log_probs).all() and np.allclose(
        log_probs[:, :5], log_probs[0, :5], atol=1e-4
    )
    assert np.exp(log_probs[:, 5]).sum() == pytest.approx(1, abs=1e-4)


def test_overlapping_windows_predict_each_subword_once_from_same_document_context(
    ranks,
):
    texts = [
        "",
        *("a " * length for length in (STRIDE - 1, STRIDE, STRIDE + 1)),
        generate_prose(1, 70),
        "é\u00a0 " + "x" * 300,
    ]
    encoder = SubwordEncoder(ranks)
    alphabet = Alphabet.from_counts(np.arange(len(ranks) + 1))
    words = split_words(pa.array(texts))
    common_words = pa.array(["unused", "a"])
    subword_ids = SubwordEncoder(
        ranks, Lexicon(common_words, encoder.spell(common_words))
    ).spell(words.distinct)
    windows = build_context_windows(words, subword_ids, alphabet)
    for row, text in enumerate(texts):
        ids = [
            token_id
            for word in extract_words(text)
            for token_id in encoder.encoding.encode_ordinary(f" {word}")
        ]
        symbols = alphabet.symbol_of[[-1] * (OVERLAP + 1) + ids + [-1]].tolist()
        row_mask = windows.rows == row
        ends = OVERLAP + 1 + windows.filled[row_mask]
        actual = [
            window[:end].tolist()
            for window, end in zip(windows.symbols[row_mask], ends)
        ]
        assert actual == [
            symbols[start : start + CONTEXT_LENGTH + 1]
            for start in range(0, len(ids) + 1, STRIDE)
        ]
        assert windows.log_shares[row] == pytest.approx(alphabet.log_share[ids].sum())


def test_every_prediction_depends_on_subword_half_a_context_length_earlier(
    network, ranks
):
    length = 3 * CONTEXT_LENGTH
    lag = CONTEXT_LENGTH // 2
    texts = [
        " ".join("the" if i == changed_index else "a" for i in range(length))
        for changed_index in range(-1, length - lag)
    ]
    words = split_words(pa.array(texts))
    alphabet = Alphabet.from_counts(np.arange(len(ranks) + 1))
    windows = build_context_windows(
        words, SubwordEncoder(ranks).spell(words.distinct), alphabet
    )
    baseline, *perturbed = network.log_probabilities(windows.symbols)[
        windows.scored()
    ].reshape(len(texts), -1)
    assert all(
        abs(log_probs[i + lag] - baseline[i + lag]) > 1e-9
        for i, log_probs in enumerate(perturbed)
    )


def test_baseline_matches_reference_for_common_and_rare_words(spark, ranks):
    train_rows = (
        [(n, generate_prose(n)) for n in range(60)]
        + make_edge_case_rows()[:5]
        + make_edge_case_rows()[6:]
    )
    rows = [(100, generate_prose(100)), *train_rows[:5], *make_edge_case_rows()]
    model = train_language_model(
        documents(spark, train_rows), ranks, max_common_words=300
    )
    actual = score_texts(documents(spark, rows), model).collect()
    expected = reference_baseline_scores(
        [text for _, text in train_rows], [text for _, text in rows]
    )
    assert np.allclose(
        sorted((row.n_tokens, row.n_known, row.base_score) for row in actual),
        sorted(expected),
        1e-12,
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_attention_learns_dependencies_beyond_previous_word(spark, ranks):
    def generate_text(seed: int, consistent: bool = True) -> str:
        rng = random.Random(seed)
        animals = ["cat", "dog", "bird", "fish"]
        subjects = rng.choices(animals, k=300)
        return " ".join(
            f"the {animal} is a {animal if consistent else rng.choice(animals)}"
            for animal in subjects
        )

    model = train_language_model(
        documents(spark, [(n, generate_text(n)) for n in range(1200)]), ranks
    )
    holdout_df = documents(
        spark, [(1, generate_text(5000)), (2, generate_text(5000, consistent=False))]
    )
    scores = {row.doc_id: row for row in score_texts(holdout_df, model).collect()}
    assert (
        scores[1].score > 0.3 * scores[1].base_score
        and scores[1].score > 0.7 * scores[2].score
    )


def test_training_and_scoring_handle_empty_input(spark, ranks):
    model = train_language_model(documents(spark, []), ranks)
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = score_texts(documents(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, model.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.score) == pytest.approx(
        (0, -3 * math.log10(len(ranks) + 1)), abs=1e-4
    )
