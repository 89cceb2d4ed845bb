"""Predefined reports over a directory containing the Parquet tables ``documents``, ``labels`` and ``embeddings``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    row_number,
    sha2,
    size,
    xxhash64,
)

from gustline.llm import bpe, personal_data, secret_scan
from gustline.llm.columns import (
    format_spans,
    filter_spans_by_kind,
    materialize,
    text_or_empty,
    word_count,
)
from gustline.llm.language_model import score_texts, train_language_model
from gustline.llm.lsh_forest import jaccard_join
from gustline.llm.mixing import plan_mix
from gustline.llm.quality_classifier import RuleEnsemble, fit_rule_ensemble
from gustline.llm.quality_rules import apply_rules, calibrate
from gustline.llm.sharding import assign_shards
from gustline.llm.text_statistics import text_counts
from gustline.llm.vector_duplicates import link_vectors
from gustline.sources.folders import escape_glob

# Weight schedules, assigned to sources round-robin. Their means are 3, 1 and 2; the first decays, the others ramp up.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))
MIX_BUDGET = 1.5
MIX_PASSES = 2
SHARDS = 40
RECORD_OVERHEAD = 16
MIN_QUALITY_SCORE = 0.3
FOLDS = 5
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def _is_in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of ``FOLDS`` deterministic folds. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read(spark, data_dir, "labels")
        .select("doc_id", col("quality").alias("label"))
        .distinct()
    )


def _build_span_report(
    docs: DataFrame, spans_col: str, rule_kinds: Sequence[str]
) -> DataFrame:
    spans = col(spans_col)
    counts = (
        size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in rule_kinds
    )
    digest = sha2(format_spans(filter_spans_by_kind(spans, rule_kinds)), 256)
    return docs.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def assign_schedules_round_robin(docs: DataFrame) -> DataFrame:
    """Assign ``SCHEDULES`` round-robin to the sources, ordered by name with nulls last."""
    schedule_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(SCHEDULES)
    schedules = array(*(lit(list(schedule)) for schedule in SCHEDULES))
    return (
        docs.select("source")
        .distinct()
        .withColumn("schedule", schedules[schedule_index])
    )


def train_classifier(doc_stats: DataFrame, data_dir: str) -> RuleEnsemble:
    """Fit the classifier on the labelled rows of ``doc_stats`` (``doc_id``, ``counts``), excluding the test fold."""
    labels = _read_quality_labels(doc_stats.sparkSession, data_dir).where(
        ~_is_in_fold(CLASSIFIER_TEST_FOLD)
    )
    return fit_rule_ensemble(doc_stats.join(labels, "doc_id"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and decode every document, returning checksums of the token IDs and decoded text for auditing."""
    ranks = bpe.read_ranks()
    return bpe.decode(
        bpe.encode(read(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and positions in the training mix, ordered by first position."""
    doc_sizes = materialize(
        read(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mix_plan = plan_mix(
        doc_sizes,
        assign_schedules_round_robin(doc_sizes),
        col("size"),
        MIX_BUDGET,
        MIX_PASSES,
    )
    return mix_plan.select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        (col("size") * size("plan.positions")).alias("taken"),
        "source",
        array_min("plan.positions").alias("first_position"),
        array_max("plan.positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "source", "doc_id")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, keeping identical texts adjacent."""
    records = read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(
        materialize(records), SHARDS, col("size"), col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, detected by the regex rules and formats learned from their matches."""
    docs = read(spark, data_dir, "documents")
    formats = secret_scan.learn_formats(secret_scan.label_tokens(docs))
    return _build_span_report(
        secret_scan.find_secrets(docs, formats), "secrets", list(secret_scan.RULES)
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate cluster and link count at a Jaccard threshold of 0.8 on 5-word shingles."""
    return jaccard_join(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using only text features, with 20% of the labels held out."""
    doc_stats = materialize(
        read(spark, data_dir, "documents").select(
            "doc_id", text_counts().alias("counts")
        )
    )
    score = train_classifier(doc_stats, data_dir).score(col("counts"))
    scored_docs = doc_stats.select(
        "doc_id",
        _is_in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"),
        score.alias("score"),
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a transformer and a unigram baseline, both trained on 80% of the corpus."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(docs.where(~is_held_out), bpe.read_ranks())
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's connected component, link count and keep flag at a cosine similarity threshold of 0.9."""
    return link_vectors(read(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, detected by the regex rules and context patterns learned from their matches."""
    docs_with_spans = personal_data.find_personal_data(
        read(spark, data_dir, "documents")
    )
    return _build_span_report(
        docs_with_spans, "personal_data", list(personal_data.RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, using rules calibrated to bound the false rejection rate per language."""
    doc_stats = materialize(
        read(spark, data_dir, "documents").select(
            "doc_id", "lang", text_counts().alias("counts")
        )
    )
    cutoffs = calibrate(
        doc_stats.join(_read_quality_labels(spark, data_dir), "doc_id"), "lang"
    )
    count_cols = (
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    return apply_rules(doc_stats, col("counts"), "lang", cutoffs).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )
