"""Byte-level BPE as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``, with the empty encoding as the identity.
The input is split in half recursively, and encoded halves are joined by re-encoding a window around the split point.

The window's stopping condition relies on one property: a token sequence is the encoding of its bytes if and only if
every adjacent pair is the encoding of its own bytes. (The first merge to cross a token boundary would also be the
first to cross it in that pair alone.) Adjacent pairs within the left half, the window or the right half already
satisfy this. Once the two pairs across the window's boundaries do too, no token outside the window can change.

All trees in a batch are reduced together, level by level, and identical subtrees are reduced only once.
"""

import base64
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gustline.llm.arrays import (
    to_list_array,
    byte_lengths,
    iter_chunks,
    offsets,
    concat_ranges,
)
from gustline.llm.columns import text_or_empty

# Pre-tokenization pattern for the 50k byte-level vocabularies. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 4
LEAF_TOKENS = 1024
CHUNK_BYTES = 4 << 20
CACHE_MAX_ENTRIES = 200_000
CACHE_MAX_KEY_BYTES = 48


def read_ranks(
    name: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> dict[bytes, int]:
    """Read a vocabulary file of base64 tokens and their ranks; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Encode a leaf or window: merge the lowest-ranked adjacent pair, leftmost on ties, until no merges remain."""
    size = len(data)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := ranks.get(data[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        mid = ends[start]
        if not start < mid < end or ends[mid] != end:
            continue
        ends[start], ends[mid], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(data[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(data[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return tuple([ranks[data[start:end]] for start, end in enumerate(ends) if end])


def _build_decode_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    decode_table = np.full(max(ranks.values()) + 1, None, object)
    for token, rank in ranks.items():
        decode_table[rank] = token
    return decode_table


def _split_in_half(strings: pa.Array) -> pa.Array:
    """Return the first and second half of each string, interleaved, as a zero-copy view."""
    lengths = byte_lengths(strings)
    bounds = offsets(
        np.column_stack([lengths // 2, lengths - lengths // 2]).ravel()
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        2 * len(strings),
        [None, pa.py_buffer(bounds), strings.buffers()[2]],
    )


def _interleave_by_mask(
    mask: np.ndarray, first: pa.Array, second: pa.Array
) -> pa.Array:
    """Take the next element from ``first`` where ``mask`` is true, and from ``second`` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


class TreeEncoder:
    """Per-task BPE encoder. Its methods take whole Arrow arrays and return a list of token ids per element."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str | None) -> None:
        self.ranks = ranks
        self.spelling = pa.array(_build_decode_table(ranks), pa.binary())
        self.split = regex.compile(pattern or r"(?s).+").findall
        self.merged: dict[bytes, tuple[int, ...]] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize and encode each text. Merges never cross pieces, so their encodings are just concatenated."""
        piece_to_code = defaultdict(count().__next__)
        codes = array("i")
        text_offsets = [0]
        for text in texts.to_pylist():
            codes.extend(
                map(piece_to_code.__getitem__, self.split(text, concurrent=False))
            )
            text_offsets.append(len(codes))
        pieces = pa.array(list(piece_to_code), pa.string()).cast(pa.binary())
        vocab_ids = pc.index_in(pieces, self.spelling)
        is_token = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        singletons = to_list_array(vocab_ids.drop_null(), np.ones(is_token.sum(), int))
        encoded = _interleave_by_mask(
            is_token, singletons, self.reduce(pieces.filter(~is_token))
        ).take(np.asarray(codes))
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def reduce(self, strings: pa.Array) -> pa.Array:
        """Encode short byte strings directly, and longer ones by recursively encoding and joining their halves."""
        dict_array = strings.dictionary_encode()
        is_leaf = byte_lengths(dict_array.dictionary) <= LEAF_BYTES
        encoded = self._merge(dict_array.dictionary.filter(is_leaf))
        if not is_leaf.all():
            encoded = _interleave_by_mask(
                is_leaf,
                encoded,
                self.join(
                    self.reduce(_split_in_half(dict_array.dictionary.filter(~is_leaf)))
                ),
            )
        return encoded.take(dict_array.indices)

    def join(self, halves: pa.Array) -> pa.Array:
        """Join encodings in pairs: the first with the second, the third with the fourth, and so on."""
        tokens = halves.values.to_numpy()
        half_offsets = halves.offsets.to_numpy()
        pair_start = half_offsets[:-2:2]
        mid = half_offsets[1::2]
        pair_end = half_offsets[2::2]
        start = np.maximum(mid - 1, pair_start)
        end = np.minimum(mid + 1, pair_end)
        active = np.arange(len(mid))
        windows = []
        window_indices = np.zeros(len(mid), int)
        while active.size:
            window_indices[active] = sum(map(len, windows)) + np.arange(len(active))
            sizes = (end - start)[active]
            windows.append(
                self._merge_again(tokens[concat_ranges(start[active], sizes)], sizes)
            )
            ids = windows[-1].values.to_numpy()
            bounds = windows[-1].offsets.to_numpy()
            grow_left = (start > pair_start)[active]
            grow_right = (end < pair_end)[active]
            grow_left[grow_left] = self._would_change(
                tokens[start[active[grow_left]] - 1], ids[bounds[:-1][grow_left]]
            )
            grow_right[grow_right] = self._would_change(
                ids[bounds[1:][grow_right] - 1], tokens[end[active[grow_right]]]
            )
            start[active[grow_left]] = np.maximum(2 * start - mid, pair_start)[
                active[grow_left]
            ]
            end[active[grow_right]] = np.minimum(2 * end - mid, pair_end)[
                active[grow_right]
            ]
            active = active[grow_left | grow_right]

        segments = to_list_array(
            tokens,
            np.column_stack([start - pair_start, end - start, pair_end - end]).ravel(),
        )
        take_indices = np.arange(len(segments))
        take_indices[1::3] = len(segments) + window_indices
        joined = pa.concat_arrays([segments, *windows]).take(take_indices)
        return pa.ListArray.from_arrays(joined.offsets[::3], joined.values)

    def _would_change(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs that change when their bytes are re-encoded."""
        reencoded = self._merge_again(
            np.column_stack([left, right]).ravel(), np.full(len(left), 2)
        )
        bounds = reencoded.offsets.to_numpy()
        return (np.diff(bounds) != 2) | (
            reencoded.values.to_numpy()[bounds[:-1]] != left
        )

    def _merge_again(self, tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return self._merge(
            pc.binary_join(to_list_array(self.spelling.take(tokens), sizes), b"")
        )

    def _merge(self, strings: pa.Array) -> pa.Array:
        dict_array = strings.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self.merged.get(data) or self._merge_afresh(data) for data in distinct
        ]
        return pa.array(encoded, pa.list_(pa.int32())).take(dict_array.indices)

    def _merge_afresh(self, data: bytes) -> tuple[int, ...]:
        if len(self.merged) >= CACHE_MAX_ENTRIES:
            self.merged.clear()
        ids = merge_by_rank(data, self.ranks)
        if len(data) <= CACHE_MAX_KEY_BYTES:
            self.merged[data] = ids
        return ids


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str | None = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full text without special tokens. Requires no shuffle.

    Each match of ``pattern`` is encoded separately; without a pattern the text is a single piece. Null and empty
    texts produce no ids, duplicate rows produce the same ids, and merges of equal rank are applied leftmost first.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TreeEncoder(ranks, pattern)
        for texts in batches:
            yield pa.concat_arrays(
                [encoder.encode(chunk) for chunk in iter_chunks(texts, CHUNK_BYTES)]
            )

    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def _concat_token_bytes(ids: np.ndarray, decode_table: np.ndarray) -> bytes:
    if len(ids) <= LEAF_TOKENS:
        return b"".join(decode_table[ids].tolist())
    mid = len(ids) // 2
    return _concat_token_bytes(ids[:mid], decode_table) + _concat_token_bytes(
        ids[mid:], decode_table
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if the list is null or has a null or unknown id."""
    decode_table = _build_decode_table(ranks)
    in_vocab = np.append(np.not_equal(decode_table, None), False)

    def decode_ids(ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        clipped_ids = ids.to_numpy().clip(-1, len(decode_table))
        return (
            _concat_token_bytes(clipped_ids, decode_table)
            if in_vocab[clipped_ids].all()
            else None
        )

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            (decode_ids(ids.values) for ids in id_lists),
            pa.binary(),
            size=len(id_lists),
        )

    return df.withColumn("decoded", decode_udf("token_ids"))
