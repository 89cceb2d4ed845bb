"""Train a causal self-attention model on a corpus, and score texts with it and with a unigram baseline.

Each text is tokenized into ASCII-lowercased words plus one end-of-sequence (EOS) token. Spark counts every word in
the training texts. These counts provide the baseline and the network's prior subword frequencies. The network is
then trained on all texts with local gradient descent: each task trains a replica on its partition, and the replicas
are averaged. Two short warm-up phases run first, so that the replicas in the main phase start from shared features.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from gustline.llm.arrays import TokenizedTexts, to_list_array, iter_chunks, split_words
from gustline.llm.columns import materialize, text_or_empty
from gustline.llm.subwords import (
    Alphabet,
    Lexicon,
    SubwordEncoder,
    build_context_windows,
)
from gustline.llm.transformer import Transformer, init_weights, prior_logits

SMOOTHING = 0.5
# Texts are hashed by id into 64 buckets. Each phase is (first bucket, last bucket inclusive, learning rate).
TRAINING_PHASES = ((0, 1, 0.02), (2, 9, 0.015), (10, 63, 0.008))

# Every chunk hashes the whole lexicon and encodes its own rare words, so larger chunks trade memory for speed.
_CHUNK_BYTES = 8 << 20
_AVERAGING_TASKS = 16
_MAX_COMMON_WORD_LENGTH = 32
_REPLICA_SCHEMA = "predictions long, weighted array<double>"


class LanguageModel(NamedTuple):
    """A trained model. ``word_counts`` has columns ``word`` and ``count``. Both token counts include EOS."""

    ranks: Mapping[bytes, int]
    lexicon: Lexicon
    lexicon_counts: np.ndarray
    alphabet: Alphabet
    weights: np.ndarray
    word_counts: DataFrame
    train_texts: int
    train_tokens: int
    distinct_tokens: int


def _tokenize_texts(texts: pa.Array) -> Iterator[TokenizedTexts]:
    return (
        split_words(pc.ascii_lower(chunk)) for chunk in iter_chunks(texts, _CHUNK_BYTES)
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    return chain.from_iterable(_tokenize_texts(batch["text"]) for batch in batches)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _tokenize_batches(batches):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    return (
        texts.mapInArrow(count_partition, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _count_subwords(word_counts: DataFrame, ranks: Mapping[bytes, int]) -> np.ndarray:
    vocab_size = max(ranks.values()) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(ranks)
        totals = np.zeros(vocab_size)
        for batch in batches:
            subword_ids = encoder.spell(batch["word"])
            occurrences = np.repeat(
                batch["count"].to_numpy(), subword_ids.value_lengths().to_numpy()
            )
            totals += np.bincount(
                subword_ids.flatten().to_numpy(), occurrences, vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0].astype(np.int64)}
        )

    partial_counts = word_counts.mapInArrow(count_partition, "id long, count long")
    subword_counts = (
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        subword_counts["id"].to_numpy(), subword_counts["count"].to_numpy(), vocab_size
    )


def _build_replica_batch(
    n_predictions: int, weighted_sum: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "predictions": [n_predictions],
            "weighted": to_list_array(weighted_sum, np.array([len(weighted_sum)])),
        }
    )


def _sum_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_predictions, weighted_sum = 0, 0.0
    for batch in filter(len, batches):
        n_predictions += pc.sum(batch["predictions"]).as_py()
        weighted_sum += (
            batch["weighted"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        )
    if n_predictions:
        yield _build_replica_batch(n_predictions, weighted_sum)


def _train_phase(
    texts: DataFrame, initial_model: LanguageModel, learning_rate: float, seed: int
) -> np.ndarray:
    ranks = initial_model.ranks
    lexicon = initial_model.lexicon
    alphabet = initial_model.alphabet
    weights = initial_model.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(ranks, lexicon)
        rng = np.random.default_rng(seed)
        model = Transformer(weights.copy(), prior_logits(alphabet.frequencies))
        window_chunks = (
            build_context_windows(words, encoder.spell(words.distinct), alphabet)
            for words in _tokenize_batches(batches)
        )
        minibatches = chain.from_iterable(
            windows.batches(rng.permutation(len(windows.rows)))
            for windows in window_chunks
        )
        if n_predictions := model.learn(minibatches, learning_rate):
            yield _build_replica_batch(
                n_predictions, model.weights.astype(np.float64) * n_predictions
            )

    replicas = texts.mapInArrow(train_partition, _REPLICA_SCHEMA).repartition(
        _AVERAGING_TASKS
    )
    for total in _sum_replicas(
        replicas.mapInArrow(_sum_replicas, _REPLICA_SCHEMA).toArrow().to_batches()
    ):
        return (
            total["weighted"].flatten().to_numpy() / total["predictions"][0].as_py()
        ).astype(np.float32)
    return weights


def train_language_model(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    epochs: int = 1,
    max_common_words: int = 250_000,
    seed: int = 0,
) -> LanguageModel:
    """Train for ``epochs`` epochs on the untruncated texts in ``docs``, using the subword vocabulary ``ranks``.

    Up to ``max_common_words`` words are shipped to the tasks with their encodings and counts. This also keeps
    frequent words out of the lookup join used for all other words. The limit does not affect the results.

    A null or empty text is a single EOS token, and duplicate rows each count. Empty input produces a model that is
    uniform over subwords. The weights depend on how the texts are partitioned; the counts do not.
    """
    bucketed = docs.select(
        text_or_empty().alias("text"),
        pmod(xxhash64(lit(seed), "doc_id"), lit(64)).alias("lot"),
    )
    word_counts = materialize(_count_words(bucketed.select("text")))
    n_texts = docs.count()
    n_words, n_distinct_words = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    alphabet = Alphabet.from_counts(
        np.append(_count_subwords(word_counts, ranks), n_texts)
    )
    common_words, common_counts = (
        column.combine_chunks()
        for column in _get_common_words(word_counts, max_common_words)
    )
    model = LanguageModel(
        ranks=ranks,
        lexicon=Lexicon(common_words, SubwordEncoder(ranks).spell(common_words)),
        lexicon_counts=common_counts.to_numpy(),
        alphabet=alphabet,
        weights=init_weights(seed),
        word_counts=word_counts,
        train_texts=n_texts,
        train_tokens=n_words + n_texts,
        distinct_tokens=n_distinct_words + (n_texts > 0),
    )
    for epoch in range(epochs):
        for first_bucket, last_bucket, learning_rate in TRAINING_PHASES:
            phase_texts = bucketed.where(
                col("lot").between(first_bucket, last_bucket)
            ).select("text")
            model = model._replace(
                weights=_train_phase(phase_texts, model, learning_rate, seed + epoch)
            )
    return model


def _get_common_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words.

    The histogram is cheap to collect: the number of distinct counts is roughly the square root of their sum.
    """
    short_words = word_counts.where(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = (
        short_words.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    return short_words.where(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()


def _score_components(model: LanguageModel) -> Column:
    """Return a struct column with each text's network score, baseline sums over common words, and rare words."""
    ranks = model.ranks
    lexicon = model.lexicon
    alphabet = model.alphabet
    weights = model.weights
    log_counts = np.append(np.log10(model.lexicon_counts + SMOOTHING), 0)

    def score_chunk(
        words: TokenizedTexts, encoder: SubwordEncoder, network: Transformer
    ) -> pa.Array:
        lexicon_indices = encoder.places(words.distinct)
        n_texts = len(words.per_text)
        windows = build_context_windows(
            words, encoder.spell(words.distinct, lexicon_indices), alphabet
        )
        window_log_probs = np.einsum(
            "ws,ws->w", network.log_probabilities(windows.symbols), windows.scored()
        )
        token_indices = lexicon_indices.take(words.codes)
        is_rare = token_indices < 0
        fields = {
            "n_words": words.per_text,
            "n_subwords": np.bincount(windows.rows, windows.filled, n_texts).astype(
                np.int64
            ),
            "score": (
                np.bincount(windows.rows, window_log_probs, n_texts)
                + windows.log_shares
            )
            / math.log(10),
            "log_counts": np.bincount(
                words.rows, log_counts[token_indices], n_texts
            ).astype(np.float64),
            "rare": to_list_array(
                words.distinct.take(words.codes[is_rare]),
                np.bincount(words.rows[is_rare], minlength=n_texts),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    @arrow_udf(
        "n_words long, n_subwords long, score double, log_counts double, rare array<string>"
    )
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SubwordEncoder(ranks, lexicon)
        network = Transformer(weights, prior_logits(alphabet.frequencies))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    score_chunk(words, encoder, network)
                    for words in _tokenize_texts(texts)
                ]
            )

    return score_udf(text_or_empty())


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``n_subwords`` and ``score``.

    ``score`` is the log10 probability of the whole text under the network, and ``base_score`` is the same under the
    smoothed unigram baseline. Both token counts include EOS.

    A null or empty text is scored as a single EOS token. Duplicate rows and null ids are scored like any others,
    other columns are ignored, and empty input produces an empty result.
    """
    components = docs.select(
        "doc_id", _score_components(model).alias("measures")
    ).select("doc_id", "measures.*")
    rows = materialize(
        components.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )
    # word_counts is unique on the join key, so the build side has no skew and a shuffle hash join avoids a sort.
    rare_word_stats = (
        rows.select("row", explode("rare").alias("word"))
        .join(model.word_counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_words") + 1
    n_unknown = col("n_rare") - coalesce("rare_known", lit(0))
    log_counts = (
        col("log_counts")
        + coalesce("rare_log_counts", lit(0))
        + n_unknown * math.log10(SMOOTHING)
        + math.log10(model.train_texts + SMOOTHING)
    )
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    return rows.join(rare_word_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (n_tokens - n_unknown - int(model.train_texts == 0)).alias("n_known"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        "n_subwords",
        "score",
    )
