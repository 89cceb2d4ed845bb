"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa

from gustline.llm.columns import WORD_PATTERN

_SYLLABLES = "ba ko ri mu sel tan vo ne li dra pe shu ç ñé".split()
_LEXICON = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", *_SYLLABLES)
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key node group count counts _counts words _words _key _place _spans _document _plan position place label "
    "value kind start row a.b"
).split()
PYTHON_NODES = re.compile("Python|Pandas|Arrow")


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_prose(seed: int, length: int = 80) -> str:
    words = random.Random(seed).choices(_LEXICON, k=length)
    sentences = (
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, length, 10)
    )
    return "".join(
        sentence + " \n"[index % 2] for index, sentence in enumerate(sentences)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "\U0001f600 no\u00a0break \x1c\x00 ÉCOLE\u2028x\r\ny"),
        (9006, generate_prose(9006, 30_000)),
        (9007, generate_prose(9007)),
        (9007, generate_prose(9007)),
        (9007, generate_prose(9008)),
        (None, generate_prose(9009)),
    ]


def documents(spark, rows: list[tuple], **extra_columns: list):
    """Build a DataFrame from (``doc_id``, ``text``) rows, adding ``CONFLICTING_COLUMNS`` and any ``extra_columns``."""
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns |= {
        name: pa.array(["mine"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def preserves_other_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def reference_connected_components(ids: list, adjacency) -> list[tuple]:
    """Return each row's ID, its degree and the minimum ID in its component, given an adjacency matrix."""
    neighbours = [
        [j for j, is_linked in enumerate(row) if is_linked and j != i]
        for i, row in enumerate(adjacency)
    ]
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            component_ids |= dict.fromkeys(
                visited,
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
    return [(ids[i], len(neighbours[i]), component_ids[i]) for i in range(len(ids))]
