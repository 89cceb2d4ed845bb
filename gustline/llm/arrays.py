"""Vectorized helpers for processing Arrow batches inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch, in order: ``distinct[codes[i]]`` is a word of text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray


def iter_chunks(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``chunk_bytes`` each, to keep intermediate arrays small."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(byte_lengths(texts)) // chunk_bytes)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, end - start)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    parts = pc.ascii_split_whitespace(texts)
    flat_parts = parts.flatten()
    is_nonempty = byte_lengths(flat_parts) > 0
    rows = parent_indices(pc.list_value_length(parts).to_numpy())[is_nonempty]
    words = flat_parts.filter(is_nonempty).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )
