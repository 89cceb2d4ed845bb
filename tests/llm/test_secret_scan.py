import random
import string

import numpy as np
import pytest

from gustline.llm.automata import infer_automaton
from gustline.llm.secret_scan import (
    find_secrets,
    label_tokens,
    learn_formats,
    redact_secrets,
)
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    generate_prose,
)


def generate_fake_credential(prefix: str, alphabet: str, length: int, seed: int) -> str:
    """Generate a random test credential that grants no real access."""
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def vendor_key(seed: int) -> str:
    return generate_fake_credential(
        "zq_live_", string.ascii_letters + string.digits, 24, seed
    )


@pytest.fixture(scope="module")
def formats(spark):
    rows = [
        (
            n,
            (
                f"{generate_prose(n)} api_key: {vendor_key(n)} ."
                if n % 2
                else generate_prose(n)
            ),
        )
        for n in range(400)
    ]
    return learn_formats(label_tokens(documents(spark, rows + make_edge_case_rows())))


def collect_secret_spans(spark, formats, texts: list[str]) -> list[list[tuple]]:
    rows = find_secrets(documents(spark, list(enumerate(texts))), formats).collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_state_merging_preserves_prefix_and_generalises_random_suffix():
    automaton = infer_automaton(vendor_key(seed) for seed in range(300))
    unseen_key = vendor_key(1000)
    key_score, reversed_score = automaton.log2_likelihood(
        [unseen_key, unseen_key[::-1]]
    )
    assert len(automaton.emits) < 40
    assert key_score > -24 * 6.5 and key_score > reversed_score + 40
    assert np.allclose((2**automaton.emits).sum(axis=1), 1)


def test_rule_based_detection(spark, formats):
    digest = generate_fake_credential("", "0123456789abcdef", 32, 1)
    access_key = generate_fake_credential("AKIA", "GHJK2345", 12, 1)
    cases = {
        "é\U0001f600 PassWD\" = 'madeup-1'": [("assign", "PassWD\" = 'madeup-1")],
        f"token={digest}": [("assign", f"token={digest}"), ("hex", digest)],
        "secret: 7_chars and token=token=x": [],
        "token=token: made-up-1": [],
        "to\u212aen = made-up-1, token\t= made-up-1": [],
        f"x{access_key}x {access_key[:-1]} {digest[1:]}": [("access", access_key)],
    }
    assert collect_secret_spans(spark, formats, list(cases)) == list(cases.values())


def test_detects_learned_format_outside_assignments(spark, formats):
    keys = [vendor_key(seed) for seed in range(1000, 1050)]
    non_secrets = [
        "internationalisations",
        "12345678901234567890",
        "docs/guide/getting-started",
        generate_prose(7, 400),
    ]
    spans = collect_secret_spans(
        spark, formats, [f"é ({key})." for key in keys] + non_secrets
    )
    assert spans == [[("inferred", key)] for key in keys] + [[]] * len(non_secrets)


def short_key(seed: int) -> str:
    return generate_fake_credential(
        "zq_", string.ascii_uppercase + string.digits, 9, seed
    )


def dotted_key(seed: int) -> str:
    return (
        generate_fake_credential("ZQ.v1.", string.ascii_letters, 12, seed)
        + generate_fake_credential(".", string.ascii_letters, 12, seed + 1)
        + "=="
    )


def long_key(seed: int) -> str:
    return generate_fake_credential(
        "eyJtYWRlIjoidXAifQ.eyJ", string.ascii_letters + string.digits, 300, seed
    )


@pytest.mark.parametrize("key_of", [short_key, dotted_key, long_key, vendor_key])
def test_matches_full_key_regardless_of_length_and_punctuation(spark, key_of):
    rows = [
        (n, f"{generate_prose(n)} token: {key_of(n)} ." if n % 2 else generate_prose(n))
        for n in range(800)
    ]
    learned_formats = learn_formats(label_tokens(documents(spark, rows)))
    keys = [key_of(seed) for seed in range(1000, 1020)]
    texts = [f"é ({key}), ref={key} or...{key}." for key in keys]
    spans = collect_secret_spans(
        spark,
        learned_formats,
        [*texts, f"www.example.org size=12345 {generate_prose(7, 400)}"],
    )
    assert spans == [[("inferred", key)] * 3 for key in keys] + [[]]


def test_learns_format_from_values_exceeding_sample_character_limit(spark):
    examples = spark.createDataFrame(
        [("long", long_key(seed)) for seed in range(20)], "kind string, value string"
    )
    assert list(learn_formats(examples, max_characters=10).credentials) == ["long"]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, formats):
    digest = generate_fake_credential("", "0123456789abcdef", 100_000, 2)
    docs = documents(
        spark,
        [(1, f"é token = '{digest}' and {vendor_key(5000)}"), *make_edge_case_rows()],
    )
    redacted_rows = redact_secrets(docs, formats, "#").collect()
    assert [row.text for row in redacted_rows] == [
        "é #' and #",
        *(text for _, text in make_edge_case_rows()),
    ]
    assert (
        preserves_other_columns(redacted_rows)
        and list(redacted_rows[0].asDict()) == docs.columns
    )


def test_applies_only_fixed_rules_without_training_examples(spark):
    empty_df = documents(spark, [])
    formats = learn_formats(label_tokens(empty_df))
    assert find_secrets(empty_df, formats).collect() == []
    assert collect_secret_spans(
        spark, formats, [f"apikey=made-up-1 {vendor_key(1)}"]
    ) == [[("assign", "apikey=made-up-1")]]
