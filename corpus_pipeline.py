"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, size

from gustline.llm import bpe, queries
from gustline.llm.columns import temp_column_names, word_count
from gustline.llm.lsh_forest import drop_near_duplicates
from gustline.llm.mixing import mix
from gustline.llm.secret_scan import label_tokens, learn_formats, redact_secrets
from gustline.llm.text_statistics import text_counts
from gustline.sources.folders import ScratchSpace


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' labels and filter by its score. Without labels, keep all rows.

    Null and empty texts are scored with all counts at zero, and duplicate rows are kept or dropped together.
    """
    model = queries.train_classifier(
        docs.select("doc_id", text_counts().alias("counts")), sf_dir
    )
    (counts_col,) = temp_column_names(docs, "counts")
    # Wrapping the counts in explode computes them once, instead of inlining them into every rule of the filter.
    counts_df = docs.withColumn(counts_col, explode(array(text_counts())))
    return counts_df.where(
        model.score(col(counts_col)) >= queries.MIN_QUALITY_SCORE
    ).drop(counts_col)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Null and blank texts never match."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and update ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, learn_formats(label_tokens(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the mix in curriculum order. Rows keep their id and appear at most twice; rows with no words are dropped."""
    return mix(
        docs,
        queries.assign_schedules_round_robin(docs),
        word_count(),
        queries.MIX_BUDGET,
        queries.MIX_PASSES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts have no tokens."""
    return (
        bpe.encode(docs, bpe.read_ranks())
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each result in the shared scratch directory.

    A stage's output is deleted once the next is written, so at most two outputs are stored at a time.
    """
    docs = queries.read(spark, sf_dir, "documents")
    scratch_spaces = []
    for _, stage in STAGES:
        scratch_spaces.append(ScratchSpace(spark))
        docs = scratch_spaces[-1].stage(stage(spark, docs, sf_dir))
        if len(scratch_spaces) > 1:
            scratch_spaces.pop(0).remove()
    return docs
