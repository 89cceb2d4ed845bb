import random
import re

import pytest

from gustline.llm.personal_data import (
    bootstrap,
    find_mentions,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import (
    PYTHON_NODES,
    documents,
    preserves_other_columns,
    make_edge_case_rows,
)
from tests.support import plan_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_seed_spans(text: str | None) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(reversed(digits))
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_patterns_on_fuzzed_text(spark):
    # Synthetic addresses and numbers, concatenated at random.
    parts = "a@b.c _d@e.f 192.0.2.1 256.1.1.1 0000255 4111111111111111 +1 (555) 010-0000 . . - @ 7 é \U0001f600".split()
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices([*parts, " ", " ", "\n"], k=30))) for n in range(300)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, rows[0][1]),
        (1, rows[2][1]),
        rows[3],
        (5, "+1 (555) 010-0000 at 4111-1111 1111 1111"),
    ]
    actual = find_personal_data(documents(spark, rows)).collect()
    assert len(actual) == len(rows) and preserves_other_columns(actual)
    for row in actual:
        assert [
            tuple(span) for span in row.personal_data if span.kind in REFERENCE_PATTERNS
        ] == reference_seed_spans(row.text)
    assert {span.kind for row in actual for span in row.personal_data} >= set(
        REFERENCE_PATTERNS
    )


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    rows = [
        (1, "1 " * 100_000),
        (2, "a" * 200_000 + " @"),
        (3, "x@" + "a." * 50_000 + "a"),
        (4, "9" * 200_000 + ".1"),
    ]
    mentions_df = find_mentions(documents(spark, rows))
    assert [
        row.document.id
        for row in mentions_df.collect()
        if row.kind in REFERENCE_PATTERNS
    ] == [3]
    assert not PYTHON_NODES.search(plan_text(mentions_df))


@pytest.fixture(scope="module")
def calls(spark):
    # Synthetic numbers. Bootstrapping learns the "ring _" pattern from the seeds, then learns "fax _"
    # from the local numbers that "ring _" matches. "fax _" finds one more number.
    texts = [f"please ring +1 555 010 {n:04d} today" for n in range(40)]
    contexts = ("please ring", "today"), ("our fax", "now")
    texts += [
        f"{prefix} 555-01{n:02d} {suffix}"
        for n in range(8)
        for prefix, suffix in contexts
    ]
    texts += [
        "our fax 555-0199 now",
        "scribbled: 555-0199.",
        *(f"see invoice 2024-{n:04d} below" for n in range(20)),
    ]
    texts += ["see invoice +1 555 010 0000 below"] * 100
    return documents(spark, list(enumerate(texts)))


def test_trusted_patterns_discover_new_identifiers_iteratively(calls, scratch):
    mentions_df = scratch.stage(find_mentions(calls))
    first_result, second_result = (
        bootstrap(mentions_df, scratch, iterations=iterations) for iterations in (1, 2)
    )
    first_values, second_values = (
        {row.value for row in result.values.collect()}
        for result in (first_result, second_result)
    )
    assert "555-0100" in first_values and second_values - first_values == {"555-0199"}
    assert not any("invoice" in row.pattern for row in second_result.patterns.collect())


def test_discovered_values_are_redacted_in_any_context(calls):
    texts = {row.text for row in redact_personal_data(calls, "#").collect()}
    non_invoice_texts = {text for text in texts if "invoice" not in text}
    assert non_invoice_texts == {
        "please ring # today",
        "our fax # now",
        "scribbled: #.",
    }
    assert "see invoice 2024-0000 below" in texts


def test_bootstrap_follows_chained_contexts_to_convergence(spark):
    # Synthetic numbers. Each context contains the seeds, one number learned from the previous context, and a new one.
    seeds = [f"+1 555 010 {n:04d}" for n in range(5)]
    words = ["ring", "fax", "page", "dial", "text"]
    texts = [f"{word} {seed}" for word in words for seed in seeds]
    texts += [
        f"{word} 555-010{n}"
        for step, word in enumerate(words)
        for n in {max(step - 1, 0), step}
    ]
    actual = redact_personal_data(
        documents(spark, list(enumerate(texts))), "#"
    ).collect()
    assert {row.text for row in actual} == {f"{word} #" for word in words}


def test_digit_groups_form_one_span_and_their_parts_are_still_detected(spark):
    # Synthetic numbers, with just enough seeds to trust the "ring _" pattern if each mention is counted once.
    numbers = ["555 010 0199", "(555) 010-0198", "555-0197 12"]
    cases = {f"ring {number}.": [number] for number in numbers}
    cases |= {"noted 555-0197 3 times": ["555-0197"], "from 1990 2000": []}
    texts = [*cases, *(f"ring +1 555 010 {n:04d}" for n in range(10))]
    rows = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    actual = {
        row.text: [row.text[span.start : span.end] for span in row.personal_data]
        for row in rows
    }
    assert {text: actual[text] for text in cases} == cases


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
