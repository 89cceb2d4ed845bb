"""Column expressions and staging helpers shared by the corpus operators."""

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from gustline.sources.folders import ScratchSpace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"

# The decoder strips a leading byte-order mark, so prepend one to each segment to preserve any BOM in the text.
_UTF32_BOM = codecs.BOM_UTF32_BE


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a string (truncated SHA-256)."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids and avoids skew on duplicate texts."""
    return struct(
        col("doc_id").alias("id"), fingerprint(text_or_empty()).alias("fingerprint")
    )


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key that lets a window and the join share the same partitioning."""
    return struct(col(column).alias("value"))


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the cluster's shared scratch directory until the program exits."""
    return ScratchSpace(df.sparkSession).stage(df)


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for cases where both sides grow with the corpus and neither is safe to broadcast.

    Spark estimates size from the compressed files and ignores the rows added by ``explode``. It could estimate
    millions of rows at a few megabytes and collect them on the driver.
    """
    return df.hint("merge")


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans in ``text`` with ``mask``. Spans must be sorted by start.

    With starts and ends sorted independently, the gap between an end and the next start is text that no span covers.
    Gaps are sliced from a fixed-width encoding (UTF-32), which allows constant-time access to any code point.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], F.length(text))
    candidates = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("at"), (end - start).alias("size")),
    )
    gaps = F.filter(candidates, lambda gap: gap["size"] >= 0)

    def slice_gap(utf32: Column, gap: Column) -> Column:
        return decode(
            concat(lit(_UTF32_BOM), substr(utf32, 4 * gap["at"] + 1, 4 * gap["size"])),
            "UTF-32",
        )

    # Wrap the text in a single-element array so it is encoded once rather than once per gap.
    segments = transform(
        array(encode(text, "UTF-32")),
        lambda utf32: transform(gaps, lambda gap: slice_gap(utf32, gap)),
    )
    return when(size(spans) > 0, array_join(segments[0], mask)).otherwise(text)


def redact_spans(docs: DataFrame, spans_col: str, mask: str) -> DataFrame:
    """Mask the spans in ``spans_col``, then drop that column. Update ``n_chars``, if present, for redacted rows."""
    masked_df = docs.withColumn("text", _mask_spans(col("text"), col(spans_col), mask))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked_df = masked_df.withColumn(
            "n_chars", when(size(spans_col) > 0, length).otherwise(col("n_chars"))
        )
    return masked_df.drop(spans_col)
