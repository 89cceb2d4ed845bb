import random

from pyspark.sql.functions import lit, repeat, sequence, struct, transform

from gustline.llm.columns import SPANS_SCHEMA, redact_spans


def reference_mask_text(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], "#"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_redacts_nested_overlapping_and_adjacent_spans_by_code_point(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        text = "".join(rng.choices("aé \x00\ufeff\ufffe\U0001f600", k=20))
        starts = rng.choices(range(20), k=doc_id % 7)
        rows.append(
            (
                doc_id,
                text,
                [
                    ("kind", start, min(start + rng.randint(1, 8), 20))
                    for start in sorted(starts)
                ],
            )
        )
    docs = spark.createDataFrame(
        [*rows, (300, None, []), (301, "", [])],
        f"doc_id long, text string, spans {SPANS_SCHEMA}",
    )
    expected = {
        doc_id: reference_mask_text(text, spans) for doc_id, text, spans in rows
    } | {300: None, 301: ""}
    assert dict(redact_spans(docs, "spans", "#").collect()) == expected


def test_redacts_multi_megabyte_text_with_one_span_per_line(spark):
    num_lines = 200_000

    def build_span(line_index):
        return struct(lit("kind"), 20 * line_index + 4, 20 * line_index + 19)

    spans = (
        transform(sequence("id", lit(num_lines - 1)), build_span)
        .cast(SPANS_SCHEMA)
        .alias("spans")
    )
    docs = (
        spark.range(1)
        .select(repeat(lit(f"clé {'x' * 15}\n"), num_lines).alias("text"), spans)
        .repartition(2)
    )
    assert redact_spans(docs, "spans", "#").first().text == "clé #\n" * num_lines
