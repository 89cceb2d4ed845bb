"""Exact full-text counts and derived ratios used as quality signals."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, lit

from gustline.llm.arrays import (
    TokenizedTexts,
    byte_lengths,
    iter_chunks,
    parent_indices,
    split_words,
)
from gustline.llm.columns import text_or_empty

_WHITESPACE_BYTES = b" \t\n\v\f\r"
# Byte values included in each character count. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in _WHITESPACE_BYTES and byte >> 6 != 2
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_marks": b".!?",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
)

# Maps each ratio to its (numerator, denominator) count fields.
RATIO_FIELDS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "sentence_mark_share": ("n_sentence_marks", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = np.zeros((len(texts), 256), np.int64)
    for histogram, text in zip(histograms, texts):
        histogram += np.bincount(
            np.frombuffer(text.as_buffer(), np.uint8), minlength=256
        )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_nonblank = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    rows = parent_indices(pc.list_value_length(lines_by_text).to_numpy())[
        is_nonblank
    ].astype(np.int64)
    distinct_keys = pd.unique(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    )
    num_lines = np.bincount(rows, minlength=len(texts))
    return {
        "n_lines": num_lines,
        "n_dup_lines": num_lines
        - np.bincount(distinct_keys >> 32, minlength=len(texts)),
    }


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    # Factorize each text's unigrams, then bigrams, then trigrams to compare n-grams by exact id instead of by hash.
    unigrams, distinct_keys = pd.factorize(
        words.rows.astype(np.int64) << 32 | words.codes
    )
    bigrams, _ = pd.factorize(unigrams[:-1] * len(unigrams) + unigrams[1:])
    trigrams, _ = pd.factorize(bigrams[:-1] * len(unigrams) + unigrams[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_repeated = np.zeros(len(unigrams), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return {
        "n_words": words.per_text,
        "n_distinct_words": np.bincount(
            distinct_keys >> 32, minlength=len(words.per_text)
        ),
        "n_repeat_words": np.bincount(
            words.rows[is_repeated], minlength=len(words.per_text)
        ),
    }


def text_counts() -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the ``text`` column. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts words in any trigram that occurs more than once,
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunks(texts, 1 << 18):
            chunk_counts = (
                _word_counts(split_words(chunk))
                | _line_counts(chunk)
                | _character_counts(chunk)
            )
            results.append(
                pa.StructArray.from_arrays(
                    [chunk_counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
                )
            )
        return pa.concat_arrays(results)

    return compute_counts(text_or_empty())


def statistics(counts: Column) -> dict[str, Column]:
    """Return the word count and ``RATIO_FIELDS`` of a counts struct as doubles, treating 0/0 as 0."""
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIO_FIELDS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}
