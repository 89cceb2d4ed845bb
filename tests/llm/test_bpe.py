import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import bpe
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import plan_text


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.TreeEncoder(ranks, bpe.SPLIT_PATTERN)


def join_token_sequences(encoder: bpe.TreeEncoder, left: tuple, right: tuple) -> tuple:
    return tuple(encoder.join(pa.array([left, right], pa.list_(pa.int32())))[0].as_py())


def test_encoding_matches_tiktoken(encoder, library):
    boundary_texts = st.text("ab =-'s0\n\t\x1c\x85\N{IDEOGRAPHIC SPACE}", max_size=80)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.text(st.characters(max_codepoint=0x7FF), max_size=60) | boundary_texts)
    def check(text):
        assert encoder.encode(pa.array([text]))[0].as_py() == library.encode_ordinary(
            text
        )

    check()


def test_join_is_associative_and_matches_encoding_concatenated_input(encoder, ranks):
    parts = st.text("aeht=0 ", max_size=30).map(str.encode)

    @settings(max_examples=200, deadline=None, derandomize=True)
    @given(parts, parts, parts)
    def check(first, second, third):
        a, b, c = (bpe.merge_by_rank(part, ranks) for part in (first, second, third))
        expected = bpe.merge_by_rank(first + second + third, ranks)
        assert (
            join_token_sequences(encoder, join_token_sequences(encoder, a, b), c)
            == join_token_sequences(encoder, a, join_token_sequences(encoder, b, c))
            == expected
        )

    check()


def test_join_window_expands_for_cascading_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    assert join_token_sequences(bpe.TreeEncoder(ranks, None), (97,), (256,) * 50) == (
        256,
    ) * 50 + (97,)


def test_encode_decode_round_trip(spark, ranks, library):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 20_001),
        (2, "<|endoftext|> it's  42"),
        (3, generate_prose(3, 900).replace(" ", "")),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks)
    actual = decoded_df.collect()
    assert len(actual) == len(rows) and preserves_other_columns(actual)
    assert all(
        row.token_ids == library.encode_ordinary(row.text or "") for row in actual
    )
    assert all(row.decoded == (row.text or "").encode() for row in actual)
    assert "Exchange" not in plan_text(decoded_df)


def test_invalid_token_ids_decode_to_null(spark, ranks):
    tokens_df = spark.createDataFrame(
        [(None,), ([0, None],), ([-5],), ([50_256],), ([],), ([0],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded for row in bpe.decode(tokens_df.coalesce(1), ranks).collect()
    ] == [None] * 4 + [b"", b"!"]


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256"):
        bpe.encode(documents(spark, []), {b"a": 0})
