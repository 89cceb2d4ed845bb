"""Probabilistic automata that model the formats of short ASCII strings, inferred by state merging.

The algorithm is ALERGIA (Carrasco and Oncina, 1994). Transitions are keyed by character class, so that random
substrings share states, while each state counts individual characters, so that fixed prefixes stay distinguishable.
"""

import math
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from gustline.llm.arrays import offsets

# The last class contains only the end-of-string marker.
CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
    "\n",
)
ALPHABET = "".join(CHAR_CLASSES)
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(CHAR_CLASSES)), [len(members) for members in CHAR_CLASSES]
)
_CLASS_SIZES = np.bincount(_SYMBOL_TO_CLASS)
_BYTE_TO_SYMBOL = bytes.maketrans(ALPHABET.encode(), bytes(range(len(ALPHABET))))


def _encode_symbols(strings: Iterable[str]) -> np.ndarray:
    return np.frombuffer(
        "".join(f"{value}\n" for value in strings).encode().translate(_BYTE_TO_SYMBOL),
        np.uint8,
    )


class Automaton(NamedTuple):
    """Log2 emission probabilities and transitions, indexed by state and symbol. State 0 is the initial state."""

    emits: np.ndarray
    moves: np.ndarray

    def log2_likelihood(self, strings: Sequence[str]) -> np.ndarray:
        """Compute each string's log2 likelihood in one vectorized pass. All characters must be in ``ALPHABET``."""
        symbols = _encode_symbols(strings)
        bounds = offsets(np.array([len(value) + 1 for value in strings], np.int64))
        totals = np.zeros(len(strings))
        active = np.arange(len(strings))
        pos = bounds[:-1]
        states = np.zeros(len(strings), np.int64)
        while active.size:
            totals[active] += self.emits[states, symbols[pos]]
            has_next = pos + 1 < bounds[active + 1]
            active = active[has_next]
            states = self.moves[states, symbols[pos]][has_next]
            pos = pos[has_next] + 1
        return totals


class _State:
    """A prefix tree node. Children are built lazily to limit memory use on long examples."""

    __slots__ = ("counts", "total", "_tails", "_children")

    def __init__(self, suffixes: list[memoryview]) -> None:
        self.counts = np.bincount(
            [suffix[0] for suffix in suffixes], minlength=len(ALPHABET)
        )
        self.total = len(suffixes)
        self._tails = suffixes
        self._children: dict[int, _State] = {}

    @property
    def children(self) -> dict[int, "_State"]:
        if self._tails:
            by_class: dict[int, list[memoryview]] = {}
            for suffix in self._tails:
                if len(suffix) > 1:
                    by_class.setdefault(_SYMBOL_TO_CLASS.item(suffix[0]), []).append(
                        suffix[1:]
                    )
            self._tails, self._children = [], {
                label: _State(suffixes) for label, suffixes in by_class.items()
            }
        return self._children

    def shares(self) -> np.ndarray:
        """Return this state's relative emission frequencies: per character first, then per character class."""
        return (
            np.concatenate([self.counts, np.bincount(_SYMBOL_TO_CLASS, self.counts)])
            / self.total
        )

    def log2_probabilities(self) -> np.ndarray:
        class_counts = np.bincount(_SYMBOL_TO_CLASS, self.counts)
        class_probs = (class_counts + 1 / len(CHAR_CLASSES)) / (self.total + 1)
        conditional_probs = (self.counts + 0.25) / (class_counts + 0.25 * _CLASS_SIZES)[
            _SYMBOL_TO_CLASS
        ]
        return np.log2(class_probs[_SYMBOL_TO_CLASS] * conditional_probs)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    return _State([memoryview(_encode_symbols([example])) for example in examples])


def _are_compatible(target: _State, subtree: _State, significance: float) -> bool:
    """Check that two states, and all their corresponding descendants, agree within the Hoeffding bound."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, subtree)]
    while stack:
        dst, src = stack.pop()
        bound = scale * (dst.total**-0.5 + src.total**-0.5)
        if bound < 1:
            if np.abs(dst.shares() - src.shares()).max() > bound:
                return False
            stack += [
                (dst.children[label], child)
                for label, child in src.children.items()
                if label in dst.children
            ]
    return True


def _merge_states(target: _State, subtree: _State) -> None:
    stack = [(target, subtree)]
    while stack:
        dst, src = stack.pop()
        dst.counts += src.counts
        dst.total += src.total
        for label, child in src.children.items():
            if dst.children.setdefault(label, child) is not child:
                stack.append((dst.children[label], child))
        src.children.clear()


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Merge each prefix tree state, most frequent first, into the most likely compatible state retained so far."""
    root = _build_prefix_tree(examples)
    state_ids = {root: 0}
    while frontier := [
        (src, *edge)
        for src in state_ids
        for edge in src.children.items()
        if edge[1] not in state_ids
    ]:
        parent, label, state = max(frontier, key=lambda edge: edge[2].total)
        if matches := [
            target
            for target in state_ids
            if _are_compatible(target, state, significance)
        ]:
            parent.children[label] = max(
                matches, key=lambda target: state.counts @ target.log2_probabilities()
            )
            _merge_states(parent.children[label], state)
        else:
            state_ids[state] = len(state_ids)
    transitions = [
        [
            state_ids[state.children.get(label, state)]
            for label in _SYMBOL_TO_CLASS.tolist()
        ]
        for state in state_ids
    ]
    return Automaton(
        np.array([state.log2_probabilities() for state in state_ids]),
        np.array(transitions),
    )
