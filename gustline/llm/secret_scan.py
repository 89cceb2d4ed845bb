"""Detect credentials in text using regex rules and formats inferred from known credentials."""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    floor,
    greatest,
    least,
    length,
    log2,
    sort_array,
    struct,
)

from gustline.functions.numeric import deterministic_uniform
from gustline.llm.automata import ALPHABET, Automaton, infer_automaton
from gustline.llm.columns import (
    SPANS_SCHEMA,
    redact_spans,
    temp_column_names,
    text_or_empty,
)
from gustline.sources.folders import ScratchSpace

# Regex detection rules. The last capture group of each pattern is the credential itself.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
MIN_CREDENTIAL_LENGTH = 8
INFERRED_KIND = "inferred"
KINDS = (*RULES, INFERRED_KIND)
ORDINARY_KIND = "ordinary"

_CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_.=-]{{{MIN_CREDENTIAL_LENGTH},}}"
# Dots and equals signs may be part of a credential or delimit it. Each candidate is therefore tried whole (outer dots
# stripped), split on equals signs or ellipses, and split on any dot or equals sign, with and without "=" padding.
_FIELD = r"[^.=]+(?:\.[^.=]+)*"
_FRAGMENT = r"[^.=]+"
_SUBSTRING_PATTERNS = list(
    map(
        re.compile,
        (r"[^.](?:.*[^.])?", _FIELD, f"{_FIELD}=*", _FRAGMENT, f"{_FRAGMENT}=*"),
    )
)
_EXAMPLE_PATTERN = r"\A[A-Za-z0-9+/_.=-]+\z"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


class CredentialFormats(NamedTuple):
    """One automaton per credential kind, plus a baseline automaton for ordinary tokens."""

    credentials: Mapping[str, Automaton]
    ordinary: Automaton

    def evidence(self, tokens: list[str]) -> np.ndarray:
        """Return each token's log2 likelihood ratio: best format vs. best ordinary, numeric or random baseline."""
        credential_log_likelihood = np.full(len(tokens), -np.inf)
        for automaton in self.credentials.values():
            credential_log_likelihood = np.maximum(
                credential_log_likelihood, automaton.log2_likelihood(tokens)
            )
        random_log_likelihood = [
            -len(token) * math.log2(10 if token.isdigit() else len(ALPHABET))
            for token in tokens
        ]
        return credential_log_likelihood - np.maximum(
            self.ordinary.log2_likelihood(tokens), random_log_likelihood
        )


def _iter_matches(pattern: str, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
    """Yield every match with its row index, prefiltering the texts with Arrow's linear-time regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _iter_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, pattern in RULES.items():
        for row, match in _iter_matches(pattern, texts):
            if len(match[match.lastindex]) >= MIN_CREDENTIAL_LENGTH:
                yield row, kind, match


def label_tokens(docs: DataFrame) -> DataFrame:
    """Extract labelled training examples (``kind``, ``value``) from the corpus.

    Each credential is labelled with the rule that matched it. For texts with no rule match, the first candidate
    token is labelled ``ordinary``.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kinds, values = batch["text"], [], []
            is_unmatched = np.ones(len(texts), bool)
            for row, kind, match in _iter_rule_matches(texts):
                is_unmatched[row] = False
                kinds.append(kind)
                values.append(match[match.lastindex])
            tokens = (
                pc.extract_regex(texts, f"(?P<token>{_CANDIDATE_PATTERN})")
                .filter(is_unmatched)
                .drop_null()
            )
            kinds += [ORDINARY_KIND] * len(tokens)
            values += tokens.field("token").to_pylist()
            yield pa.record_batch(
                {
                    "kind": pa.array(kinds, pa.string()),
                    "value": pa.array(values, pa.string()),
                }
            )

    return docs.select(text_or_empty().alias("text")).mapInArrow(
        extract_examples, "kind string, value string"
    )


def learn_formats(
    examples: DataFrame, max_examples: int = 1000, max_characters: int = 1_000_000
) -> CredentialFormats:
    """Infer an automaton for each ``kind`` from a hash-based sample of at most ``max_examples`` distinct values.

    Values are never truncated. They are bucketed by length in powers of two, and a bucket with more than
    ``max_characters`` in total is downsampled to roughly that budget. The budget always allows at least one value.

    Null kinds and values are ignored, as are values with characters outside the credential alphabet. Without
    examples, no formats are inferred and scans apply only the regex rules.
    """
    valid_df = (
        examples.select("kind", "value")
        .dropna()
        .where(col("value").rlike(_EXAMPLE_PATTERN))
        .distinct()
    )
    with ScratchSpace(examples.sparkSession) as scratch:
        length_bucket = floor(log2(length("value")))
        bucketed_df = scratch.stage(valid_df).withColumns(
            {"draw": deterministic_uniform("value"), "scale": length_bucket}
        )
        # Downsample each kind to about twice max_examples so per-task memory does not grow with the corpus.
        kind_counts_df = bucketed_df.groupBy("kind").count()
        budget_fraction = greatest(
            max_characters / F.sum(length("value")), F.min("draw")
        )
        fractions_df = (
            bucketed_df.groupBy("kind", "scale")
            .agg(budget_fraction.alias("fitting"))
            .join(kind_counts_df, "kind")
        )
        sample_fraction = least(2 * max_examples / col("count"), "fitting")
        sampled_df = bucketed_df.join(broadcast(fractions_df), ["kind", "scale"]).where(
            col("draw") <= sample_fraction
        )
        capped_sample = F.slice(
            sort_array(collect_list(struct("draw", "value"))), 1, max_examples
        )
        samples_by_kind = (
            sampled_df.groupBy("kind").agg(capped_sample["value"]).collect()
        )
    automata = {kind: infer_automaton(values) for kind, values in samples_by_kind}
    ordinary = automata.pop(ORDINARY_KIND, infer_automaton([]))
    return CredentialFormats(automata, ordinary)


def _candidate_substrings(candidate: str) -> set[tuple[int, str]]:
    """Return the start offset and text of each substring of ``candidate`` that may be a credential."""
    if "." not in candidate and "=" not in candidate:
        return {(0, candidate)}
    matches = (
        match
        for pattern in _SUBSTRING_PATTERNS
        for match in pattern.finditer(candidate)
    )
    return {
        (match.start(), match[0])
        for match in matches
        if len(match[0]) >= MIN_CREDENTIAL_LENGTH
    }


def _find_likely_spans(
    candidates: set[str], formats: CredentialFormats, min_bits: float
) -> dict[str, list[tuple[int, int]]]:
    """Return each candidate's spans that score at least ``min_bits``, resolving overlaps by highest score."""
    substrings = [
        (candidate, start, token)
        for candidate in candidates
        for start, token in _candidate_substrings(candidate)
    ]
    scores = formats.evidence([token for _, _, token in substrings])
    likely_spans: dict[str, list[tuple[int, int]]] = {}
    for _, candidate, start, token in sorted(
        (-scores[i], *substrings[i]) for i in np.flatnonzero(scores >= min_bits)
    ):
        spans = likely_spans.setdefault(candidate, [])
        end = start + len(token)
        insert_index = bisect_left(spans, (end,))
        if not insert_index or spans[insert_index - 1][1] <= start:
            spans.insert(insert_index, (start, end))
    return likely_spans


def _scan_texts(
    texts: pa.Array, formats: CredentialFormats, min_bits: float
) -> pa.Array:
    rule_spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for row, kind, match in _iter_rule_matches(texts):
        rule_spans[row].append((match.start(), KINDS.index(kind), match.end()))

    likely_spans = _find_likely_spans(
        {match[0] for _, match in _iter_matches(_CANDIDATE_PATTERN, texts)},
        formats,
        min_bits,
    )
    inferred_spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for row, match in _iter_matches(_CANDIDATE_PATTERN, texts):
        for start, end in likely_spans.get(match[0], ()):
            inferred_spans[row].append(
                (match.start() + start, KINDS.index(INFERRED_KIND), match.start() + end)
            )

    spans_by_row = []
    for row_rule_spans, row_inferred_spans in zip(
        map(sorted, rule_spans), inferred_spans
    ):
        running_max_end = [0, *accumulate((end for _, _, end in row_rule_spans), max)]
        uncovered = [
            span
            for span in row_inferred_spans
            if running_max_end[bisect_left(row_rule_spans, span)] < span[2]
        ]
        spans_by_row.append(
            [
                (KINDS[kind], start, end)
                for start, kind, end in sorted(row_rule_spans + uncovered)
            ]
        )
    return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))


def find_secrets(
    docs: DataFrame,
    formats: CredentialFormats,
    min_bits: float = 12.0,
    output: str = "secrets",
) -> DataFrame:
    """Add a column of all secret spans (``kind``, ``start``, ``end``), sorted by start and then ``KINDS`` order.

    Offsets are in code points and ``end`` is exclusive. Matches of the same rule never overlap, but matches of
    different rules may. Every sequence of at least ``MIN_CREDENTIAL_LENGTH`` credential characters is a candidate,
    as are its substrings delimited by dots and equals signs. A candidate becomes an ``inferred`` span if it scores
    at least ``min_bits``, overlaps no higher-scoring span and is not contained in a rule match. Null and empty
    texts have no spans, and duplicate rows get identical spans. No shuffle is required.
    """

    @arrow_udf(SPANS_SCHEMA)
    def scan_secrets(texts: pa.Array) -> pa.Array:
        return _scan_texts(texts, formats, min_bits)

    return docs.withColumn(output, scan_secrets(text_or_empty()))


def redact_secrets(
    docs: DataFrame, formats: CredentialFormats, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret with ``mask``, preserving all rows and columns. Null texts stay null."""
    (spans_col,) = temp_column_names(docs, "spans")
    return redact_spans(find_secrets(docs, formats, output=spans_col), spans_col, mask)
