"""Detect personal data (PII) by bootstrapping, using only built-in DataFrame functions.

Regex rules find the seeds: email addresses, IP addresses, card numbers and phone numbers. Lexical patterns are
extracted from the words around each mention of a seed or other identifier-like token, forming a bipartite graph of
patterns and values. Confidence is then propagated iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern
is trusted if most of its values are known to be of one kind, and a value is accepted if it occurs in trusted patterns.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    every,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from gustline.llm.columns import (
    SPANS_SCHEMA,
    document_key,
    redact_spans,
    temp_column_names,
    text_or_empty,
)
from gustline.sources.folders import ScratchSpace

# Seed rules. Possessive quantifiers and leading guards keep matching linear and avoid stack overflows on long inputs.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*RULES, *(f"likely_{kind}" for kind in RULES))

_CANDIDATE_KIND = "candidate"
# A sequence of letters, digits and separators containing a digit or an at sign, excluding trailing separators.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9@._/+-])(?=[\p{L}._/+-]*+[0-9@])[\p{L}0-9@._/+-]{5,}[\p{L}0-9]"
)
_GROUPED_KIND = "grouped"
# Digit groups, optionally in parentheses, delimited by spaces or a separator.
_DIGIT_GROUP_PATTERN = r"(?:[0-9]++|\([0-9]++\))"
_GROUPED_NUMBER_PATTERN = rf"(?=[0-9(+])(?<![\p{{L}}0-9])\+?{_DIGIT_GROUP_PATTERN}(?:(?:[./]|\x20*+-?\x20*+){_DIGIT_GROUP_PATTERN})++"
_CANDIDATE_PATTERNS = {
    _CANDIDATE_KIND: _IDENTIFIER_PATTERN,
    _GROUPED_KIND: _GROUPED_NUMBER_PATTERN,
}
# Cheap prefilters: text can only match a full pattern if it also matches that pattern's prefilter.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"\.[0-9]",
    "card": "[0-9]",
    "phone": r"\+[0-9]",
    _CANDIDATE_KIND: "[0-9@]",
    _GROUPED_KIND: "[0-9]",
}
_OCTET_PATTERN = r"(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
_CONTEXT_CHARACTERS = 48


class BootstrapResult(NamedTuple):
    """The learned ``pattern`` and ``value`` rows, each with its ``kind`` and ``confidence``."""

    patterns: DataFrame
    values: DataFrame


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    return (
        aggregate(transform(reversed_digits, luhn_term), lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]+", "")
    return (
        when(
            kind == "ip",
            value.rlike(rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"),
        )
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .when(kind == _CANDIDATE_KIND, (length(digits) >= 4) | value.contains("@"))
        .when(
            kind == _GROUPED_KIND,
            (length(digits) >= 4) & (length(value) >= 6) & value.rlike(r"[\x20(]"),
        )
        .otherwise(True)
    )


def _lexical_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: the previous word, the previous two, one on each side, and the next two."""
    left_words, right_words = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0) for side in (before, after)
    )
    second_prev_word, prev_word = (
        try_element_at(left_words, lit(index)) for index in (-2, -1)
    )
    next_word, second_next_word = (
        try_element_at(right_words, lit(index)) for index in (1, 2)
    )
    patterns = (
        concat(prev_word, lit(" _")),
        concat(second_prev_word, lit(" "), prev_word, lit(" _")),
        concat(prev_word, lit(" _ "), next_word),
        concat(lit("_ "), next_word, lit(" "), second_next_word),
    )
    return array_compact(array(*patterns))


def _overlaps_other_match(is_other: Column) -> Column:
    """Check whether a match overlaps any match in the same document that satisfies ``is_other``."""
    document_window = Window.partitionBy("document")
    last_end = F.max(when(is_other, col("end"))).over(document_window.orderBy("start"))
    next_start = F.min(when(is_other, col("start"))).over(
        document_window.orderBy(desc("start"))
    )
    return ((last_end > col("start")) | (next_start < col("end"))).eqNullSafe(True)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return seeds and candidates that overlap no seed, with ``document``, ``kind``, ``value``, span and patterns.

    Candidates are identifiers without spaces and grouped numbers. Where the two overlap, the grouped number is
    flagged as ``second_reading``, an alternative parse of the same mention.
    """
    text = text_or_empty()

    def extract_matches(kind: str, pattern: str) -> Column:
        values = regexp_extract_all(text, lit(pattern), 0)
        gaps = split(text, pattern, -1)
        parts = struct(
            lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
        )
        return when(text.rlike(_PREFILTER_PATTERNS[kind]), parts)

    scans = array(
        *(
            extract_matches(kind, pattern)
            for kind, pattern in {**RULES, **_CANDIDATE_PATTERNS}.items()
        )
    )
    before, after = (F.slice("gaps", start, size("values")) for start in (1, 2))
    values_with_context = arrays_zip(
        col("values").alias("value"), before.alias("before"), after.alias("after")
    )
    matches = (
        docs.where(text.rlike(_PREFILTER_PATTERNS[_CANDIDATE_KIND]))
        .select(document_key().alias("document"), "text")
        .select("document", inline(array_compact(scans)))
        .select(
            "document", "kind", posexplode(values_with_context).alias("place", "match")
        )
        .select(
            "document",
            "kind",
            "place",
            "match.value",
            length("match.before").alias("gap"),
            right("match.before", lit(_CONTEXT_CHARACTERS)).alias("before"),
            left("match.after", lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        .repartition("document")
        .distinct()
    )
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("document", "kind").orderBy("place")
    )
    is_seed = col("kind").isin(*RULES)
    is_alternative_parse = (col("kind") == _GROUPED_KIND) & _overlaps_other_match(
        col("kind") == _CANDIDATE_KIND
    )
    patterns = _lexical_patterns(col("before"), col("after"))
    return (
        matches.withColumn("end", end.cast("int"))
        .withColumn("start", col("end") - length("value"))
        .where(_is_valid(col("kind"), col("value")))
        .withColumns(
            {
                "touches_seed": _overlaps_other_match(is_seed),
                "second_reading": is_alternative_parse,
            }
        )
        .where(is_seed | ~col("touches_seed"))
        .select(
            "document",
            "kind",
            "value",
            "start",
            "end",
            "second_reading",
            patterns.alias("patterns"),
        )
    )


def _select_most_likely_kind(scores: DataFrame, key: str) -> DataFrame:
    return (
        scores.groupBy(key)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(key, "best.*")
    )


def bootstrap(
    mentions: DataFrame,
    scratch: ScratchSpace,
    min_confidence: float = 0.7,
    min_support: int = 5,
    iterations: int | None = None,
) -> BootstrapResult:
    """Score the pattern-value graph until no new value is accepted, for at most ``iterations`` rounds if given.

    A pattern's confidence for a kind is the summed confidence of its values of that kind, divided by its total
    value count plus one. It needs at least ``min_support`` values of that kind. A value's confidence is the
    probability that at least one of its trusted patterns is correct (noisy-OR).

    Edges are deduplicated, so duplicate texts or values add no support. An alternative parse (``second_reading``)
    can be accepted but does not affect pattern scores. Accepted values are never removed, which ensures termination.
    """
    pairs = mentions.select(
        explode("patterns").alias("pattern"), "value", "second_reading"
    )
    edges = scratch.stage(
        pairs.groupBy("pattern", "value").agg(
            every("second_reading").alias("second_reading")
        )
    )
    seeds = mentions.where(col("kind").isin(*RULES)).select(
        "value", lit(1.0).alias("confidence"), "kind"
    )
    values = seeds = scratch.stage(_select_most_likely_kind(seeds, "value"))
    value_count = seeds.count()
    for _ in count() if iterations is None else range(max(iterations, 1)):
        pattern_scores = (
            edges.where(~col("second_reading"))
            .join(values, "value", "left")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("evidence"), F.count("*").alias("support"))
            .withColumn(
                "confidence",
                col("evidence")
                / (F.sum("support").over(Window.partitionBy("pattern")) + 1),
            )
        )
        trusted = pattern_scores.where(
            (col("confidence") >= min_confidence) & (col("support") >= min_support)
        )
        patterns = scratch.stage(_select_most_likely_kind(trusted, "pattern"))
        if patterns.isEmpty():
            break
        noisy_or = (1 - product(1 - col("confidence"))).alias("confidence")
        value_scores = (
            edges.join(patterns, "pattern").groupBy("value", "kind").agg(noisy_or)
        )
        values = scratch.stage(
            _select_most_likely_kind(values.unionByName(value_scores), "value")
        )
        value_count, previous_count = values.count(), value_count
        if value_count == previous_count:
            break
    return BootstrapResult(patterns, values)


def find_personal_data(
    docs: DataFrame,
    min_confidence: float = 0.7,
    min_support: int = 5,
    iterations: int | None = None,
    output: str = "personal_data",
) -> DataFrame:
    """Add a column of PII spans (``kind``, ``start``, ``end``) for the full text, sorted by start, then ``KINDS``.

    Offsets are in code points and ``end`` is exclusive. A rule match that fails validation (IP: octets up to 255;
    card: 14 to 19 digits and Luhn; phone: 10 to 15 digits) is not a seed, and its substrings are not retried. Every
    occurrence of a value accepted by ``bootstrap`` is labeled ``likely_<kind>``, with the kind inferred from its
    contexts, unless it is nested in a longer accepted value.

    Null and empty texts have no spans. IDs may be null or duplicated; each row gets the spans of its own text.
    Empty input produces an empty DataFrame.
    """
    scratch = ScratchSpace(docs.sparkSession)
    mentions = scratch.stage(find_mentions(docs))
    values = bootstrap(
        mentions, scratch, min_confidence, min_support, iterations
    ).values
    likely_values = values.select("value", concat(lit("likely_"), "kind").alias("kind"))
    is_seed = col("kind").isin(*RULES)
    accepted = mentions.where(~is_seed).drop("kind").join(likely_values, "value")
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = accepted.withColumn(
        "inside", (F.max("end").over(preceding_window) >= col("end")).eqNullSafe(True)
    )
    detections = mentions.where(is_seed).unionByName(
        flagged.where(~col("inside")).drop("inside")
    )

    key_col, spans_col = temp_column_names(docs, "document", "found")
    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    sorted_spans = sort_array(collect_list(struct("start", rank, "end", "kind")))
    spans = transform(
        sorted_spans, lambda span: struct(span["kind"], span["start"], span["end"])
    ).cast(SPANS_SCHEMA)
    spans_by_document = detections.groupBy(col("document").alias(key_col)).agg(
        spans.alias(spans_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        spans_by_document, key_col, "left"
    )
    return joined.withColumn(
        output, coalesce(spans_col, array().cast(SPANS_SCHEMA))
    ).drop(key_col, spans_col)


def redact_personal_data(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace all personal data with ``mask``, preserving rows and columns. Null text stays null."""
    (spans_col,) = temp_column_names(docs, "spans")
    return redact_spans(find_personal_data(docs, output=spans_col), spans_col, mask)
