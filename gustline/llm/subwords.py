"""Encode words as subwords and build overlapping context windows for the language model."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view

from gustline.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    byte_lengths,
    offsets,
    parent_indices,
    concat_ranges,
)
from gustline.llm.transformer import (
    BATCH_SIZE,
    CONTEXT_LENGTH,
    OVERLAP,
    STRIDE,
    VOCAB_SIZE,
)

_SHARED_SYMBOLS = 64
# Each word is encoded with its leading space. Very long words are split into chunks.
_PIECE_PATTERN = r" ?[^ ]{1,128}"


class Lexicon(NamedTuple):
    """Frequent words and their subword ids, precomputed once and shared across tasks."""

    words: pa.Array = pa.array([], pa.string())
    spellings: pa.Array = pa.array([], pa.list_(pa.uint32()))


class SubwordEncoder:
    """Encodes words with a byte-level BPE vocabulary. The id after the last vocabulary id marks end-of-text."""

    def __init__(
        self, ranks: Mapping[bytes, int], lexicon: Lexicon = Lexicon()
    ) -> None:
        self.encoding = tiktoken.Encoding(
            "subwords", pat_str=_PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.lexicon = lexicon
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is missing."""
        return pc.index_in(words, self.lexicon.words).fill_null(-1).to_numpy()

    def spell(
        self, words: pa.Array, lexicon_indices: np.ndarray | None = None
    ) -> pa.Array:
        """Encode each word as a list of subword ids."""
        lexicon_indices = (
            self.places(words) if lexicon_indices is None else lexicon_indices
        )
        uncached_words = words.filter(lexicon_indices < 0).cast(pa.string())
        text = pc.binary_join(
            to_list_array(uncached_words, np.array([len(uncached_words)])), " "
        )[0].as_py()
        ids = (
            self.encoding.encode_to_numpy(f" {text}")
            if text
            else np.zeros(0, np.uint32)
        )
        word_offsets = np.searchsorted(
            offsets(self.widths[ids]), offsets(byte_lengths(uncached_words) + 1)
        )
        encoded_words = pa.concat_arrays(
            [self.lexicon.spellings, to_list_array(ids, np.diff(word_offsets))]
        )
        return encoded_words.take(
            np.where(
                lexicon_indices < 0,
                len(self.lexicon.words) + np.cumsum(lexicon_indices < 0) - 1,
                lexicon_indices,
            )
        )


class Alphabet(NamedTuple):
    """The model symbol for each subword id, the id's log probability given that symbol, and symbol frequencies.

    End-of-text and frequent subwords get dedicated symbols. The remaining subwords share a few symbols, whose
    probability is divided among them in proportion to their counts.
    """

    symbol_of: np.ndarray
    log_share: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Alphabet":
        rank = np.argsort(np.argsort(-np.append(counts[:-1], np.inf), kind="stable"))
        num_dedicated = VOCAB_SIZE - _SHARED_SYMBOLS
        id_to_symbol = np.where(
            rank < num_dedicated, rank, num_dedicated + rank % _SHARED_SYMBOLS
        ).astype(np.int16)
        smoothed = counts + 0.01
        frequencies = np.bincount(id_to_symbol, smoothed, VOCAB_SIZE)
        return cls(
            id_to_symbol,
            np.log(smoothed / frequencies[id_to_symbol]),
            frequencies + 1e-12,
        )


class ContextWindows(NamedTuple):
    """Sliding windows over texts. Window ``i`` belongs to text ``rows[i]`` and has ``filled[i]`` non-padding targets."""

    symbols: np.ndarray
    rows: np.ndarray
    filled: np.ndarray
    log_shares: np.ndarray

    def scored(self) -> np.ndarray:
        """Return each window's loss mask, which is true for non-padding targets."""
        return np.tri(STRIDE + 1, STRIDE, -1, bool).take(self.filled, axis=0)

    def batches(self, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of windows and their loss masks in the given order."""
        loss_mask = self.scored()
        for start in range(0, len(order), BATCH_SIZE):
            batch_indices = order[start : start + BATCH_SIZE]
            yield self.symbols.take(batch_indices, axis=0).astype(
                np.intp
            ), loss_mask.take(batch_indices, axis=0)


def build_context_windows(
    words: TokenizedTexts, encoded_words: pa.Array, alphabet: Alphabet
) -> ContextWindows:
    """Build windows that predict each subword and end-of-text exactly once, padding both sides with end-of-text."""
    ids = encoded_words.values.to_numpy()
    word_offsets = encoded_words.offsets.to_numpy()
    word_symbols = pa.ListArray.from_arrays(word_offsets, alphabet.symbol_of[ids]).take(
        words.codes
    )
    conditional_log_probs = np.add.reduceat(
        alphabet.log_share[ids], word_offsets[:-1]
    ).take(words.codes)
    text_offsets = word_symbols.offsets.to_numpy()[offsets(words.per_text)]

    subword_counts = np.diff(text_offsets)
    window_counts = subword_counts // STRIDE + 1
    starts = offsets(window_counts * STRIDE + OVERLAP + 1)
    padded = np.full(starts[-1] + CONTEXT_LENGTH + 1, alphabet.symbol_of[-1])
    for start, symbols in zip(
        starts + OVERLAP + 1,
        np.split(word_symbols.values.to_numpy(), text_offsets[1:-1]),
    ):
        padded[start : start + len(symbols)] = symbols
    rows = parent_indices(window_counts)
    window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts) * STRIDE
    return ContextWindows(
        sliding_window_view(padded, CONTEXT_LENGTH + 1)[starts[rows] + window_offsets],
        rows,
        np.minimum(subword_counts[rows] + 1 - window_offsets, STRIDE),
        np.bincount(words.rows, conditional_log_probs, len(window_counts)),
    )
