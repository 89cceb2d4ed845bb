"""Test CSV file reading and validation. All inputs, including the malformed ones, are synthetic."""

import csv
import datetime
import gzip
import io
import random

import pytest
from pyspark.sql.functions import col, lit, to_date

from gustline.functions import coercion
from gustline.functions.csv_cells import has_open_quote, split_cells
from gustline.operators import snapshots, validation
from gustline.sources.csv_files import WHOLE_FILE_BYTES_SETTING
from gustline.sources.delivery import find_files, unpack_archive
from tests.support import (
    INF,
    at,
    csv_text,
    day,
    make_df,
    settings,
    collect_sorted_tuples,
    write_files,
)

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
ROW = "2022-03-30 00:00:00,1,5,90,1.5"

FILE_VALIDATION_CASES = {
    "data_group_1.csv": (f"{HEADER}\n{ROW}\n{ROW}", "accepted", 2),
    "data_group_001 [a+b] 5%.csv": (
        f"\ufeff\r\n{HEADER}\r\n\r\n{ROW}\r\n",
        "accepted",
        1,
    ),
    "data_group_1_header.csv": (HEADER, "accepted", 0),
    "data_group_1_gaps.csv": (
        f"{HEADER},remark\n,1,NA, ,null\n2022-03-30,2\n",
        "accepted",
        2,
    ),
    "_data_group_1.csv": (f"{HEADER}\n{ROW}\n", "bad_group_name", 1),
    "data_group_1 10:30.csv": (f"{HEADER}\n{ROW}", "accepted", 1),
    "_old/.new/data_group_1.csv": (f"{HEADER}\n{ROW}", "accepted", 1),
    "data_group_1_plain.csv.gz": (f"{HEADER}\n{ROW}", "accepted", 1),
    "data_group_1_cut.csv": (f"{HEADER}\r\n{ROW}\r", "bad_value", 1),
    "data_group_1_absent.csv": (None, "missing", None),
    "data_group_1_zero.csv": ("", "empty", None),
    "data_group_1_blank.csv": ("\ufeff\n\r\n", "empty", None),
    "data_group_1_surplus.csv": (f"{HEADER}\n{ROW}\n{ROW},\n", "malformed", None),
    "data_group_1_open.csv": (
        f'{HEADER}\n"2022-03-30,1,5,90,1\n{ROW}\n',
        "malformed",
        None,
    ),
    "data_group_1_case.csv": (f"{HEADER.title()}\n{ROW}\n", "missing_column", 1),
    "data_group_1_semicolon.csv": (
        f"{HEADER}\n{ROW}\n".replace(",", ";"),
        "missing_column",
        1,
    ),
    "data_group_1_word.csv": (f"{HEADER}\n2022-03-30,1,abc,90,1\n", "bad_value", 1),
    "data_group_1_no_id.csv": (f"{HEADER}\n2022-03-30,,5,90,1\n", "bad_value", 1),
    "readings.csv": (f"{HEADER}\n{ROW}\n", "bad_group_name", 1),
    "data_group_4.csv": (f"{HEADER}\n{ROW}\n", "unknown_group", 1),
    "data_group_2.csv": (f"{HEADER}\n{ROW}\n", "id_out_of_range", 1),
}


def _land_files(scratch, contents: dict[str, str | None]):
    rows = [
        (path, at(minute), text) for minute, (path, text) in enumerate(contents.items())
    ]
    return unpack_archive(
        make_df(scratch.spark, rows, "feed_files"), scratch.path("in {1}"), scratch
    )


def _apply_to_texts(spark, column_fn, texts: list[str]) -> list:
    df = make_df(spark, enumerate(texts), "place int, text string").select(
        "place", column_fn(col("text"))
    )
    return [value for _, value in collect_sorted_tuples(df)]


def test_validates_all_files_in_one_pass(scratch, groups, either_path):
    delivery = _land_files(
        scratch, {path: text for path, (text, *_) in FILE_VALIDATION_CASES.items()}
    )
    expected = sorted(
        (path, verdict, n_rows)
        for path, (_, verdict, n_rows) in FILE_VALIDATION_CASES.items()
    )
    for row_filter in (None, lit(False)):
        verdicts = validation.validate(
            delivery, groups, scratch, keep=row_filter
        ).verdicts
        assert (
            collect_sorted_tuples(verdicts, "file_path", "verdict", "n_rows")
            == expected
        )


def test_parsed_rows_are_independent_of_file_split_boundaries(spark, scratch):
    delivery = _land_files(
        scratch, {path: text for path, (text, *_) in FILE_VALIDATION_CASES.items()}
    )
    unsplit_rows = collect_sorted_tuples(validation.read_text_rows(delivery, scratch))
    for split_bytes in (1, 7, len(HEADER) + 1):
        with settings(spark, {WHOLE_FILE_BYTES_SETTING: split_bytes}):
            assert (
                collect_sorted_tuples(validation.read_text_rows(delivery, scratch))
                == unsplit_rows
            )


def test_filtered_out_lines_are_validated_but_not_staged(scratch, groups):
    rows = [
        (at(minute, offset), 1, 5, 90, 1)
        for offset in range(10)
        for minute in range(20)
    ]
    contents = {
        "data_group_1.csv": csv_text(rows),
        "data_group_1b.csv": csv_text([(at(), 1, "?", 1, 1)]),
    }
    delivery = _land_files(scratch, contents)
    validated = validation.validate(
        delivery, groups, scratch, keep=to_date("ts") == day(3)
    )
    assert collect_sorted_tuples(validated.verdicts, "verdict", "n_rows", "n_kept") == [
        ("accepted", 200, 20),
        ("bad_value", 1, 0),
    ]
    assert validated.lines.count() == 20 + 4


def test_cells_round_trip_through_csv_writer(spark):
    rng = random.Random(0)
    rows = [
        [
            "".join(rng.choices('a ,"$\\é点\u2028', k=rng.randint(0, 5)))
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows.append(['x, "y" ' * 50_000, ""])
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(row)
        lines.append(buffer.getvalue())
    assert _apply_to_texts(spark, split_cells, lines) == rows
    assert not any(_apply_to_texts(spark, has_open_quote, lines))


def test_detects_unclosed_quote_only_at_cell_start(spark):
    assert _apply_to_texts(
        spark, has_open_quote, ['a,"b', '"a""', 'a,5"3', '"a"b"']
    ) == [True, True, False, False]


@pytest.mark.parametrize(
    ("convert", "good", "bad"),
    [
        (
            coercion.to_time,
            {
                "2022-03-30": at(),
                "2022-03-27T02:30": at(150, days=-3),
                "2022-03-30 00:00:00.000001": at() + datetime.timedelta(microseconds=1),
            },
            [
                "2022-02-30",
                "2022-03",
                "2022-3-1",
                "2022-03-30 24:00",
                "2022-03-30 00:00Z",
                "0000-01-01",
            ],
        ),
        (
            lambda text: coercion.to_time(text, "MM/dd/yyyy HH:mm"),
            {"03/30/2022 00:05": at(5), "03/27/2022 02:30": at(150, days=-3)},
            ["02/30/2022 00:00", "2022-03-30 00:00", "03/30/2022", ""],
        ),
        (
            coercion.to_number,
            {"5.": 5.0, "-.5": -0.5, "+1E-2": 0.01, "1e999": INF},
            ["1.5f", "Infinity", "0x10", "3,25", "1.2.3", "--", ".", "1e", "٣", "1\r"],
        ),
        (
            coercion.to_id,
            {
                "51.9": 51,
                "-1.5": -1,
                ".5": 0,
                "5.19e1": 51,
                "1e-99999999": 0,
                f"{2**63 - 1}.9": 2**63 - 1,
            },
            [str(2**63), "1e19", "1e99999999", "WT-7", ""],
        ),
    ],
)
def test_conversions_are_strict(spark, convert, good, bad):
    assert _apply_to_texts(spark, convert, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_resolves_columns_by_name_and_preserves_row_order(scratch, either_path):
    contents = {
        "long.csv": "power_output,turbine_id,turbine_id\n"
        + "".join(f"{n},7,8\r\n\n" for n in range(1, 2001)),
        "short.csv": '"turbine_id",power_output\n" 9 "\n',
    }
    df = validation.read_text_rows(_land_files(scratch, contents), scratch)
    assert collect_sorted_tuples(
        df, "file_path", "row_no", "ts", "turbine_id", "power_output"
    ) == [
        *[("long.csv", n, None, "7", str(n)) for n in range(1, 2001)],
        ("short.csv", 1, None, " 9 ", None),
    ]


def test_reports_validation_error_details(scratch, groups):
    contents = {
        "data_group_1.csv": f"{HEADER}\nnoon,1,5,90, ERR\n2022-03-30,NA,5,90,1\n",
        "data_group_2.csv": "timestamp, turbine_id,wind_speed,wind_direction\nnoon,6,5,90\n",
        "data_group_3.csv": csv_text(
            [(None, turbine_id, 1, 1, 1) for turbine_id in (11, 12, 16, 13, "16.0", 14)]
        ),
    }
    delivery = _land_files(scratch, contents)
    validated = validation.validate(delivery, groups, scratch)
    assert collect_sorted_tuples(validation.bad_cells(delivery, validated.lines)) == [
        ("data_group_1.csv", 1, "power_output", " ERR"),
        ("data_group_1.csv", 1, "timestamp", "noon"),
        ("data_group_1.csv", 2, "turbine_id", "NA"),
    ]
    assert collect_sorted_tuples(
        validation.find_missing_columns(delivery, validated.lines)
    ) == [
        ("data_group_2.csv", "power_output"),
        ("data_group_2.csv", "turbine_id"),
    ]
    assert collect_sorted_tuples(validated.foreign_ids()) == [
        ("data_group_3.csv", 3, 16, 2, 3)
    ]
    assert collect_sorted_tuples(validated.missing_turbines()) == [
        ("data_group_3.csv", at(2), 3, 15)
    ]
    assert validated.readings().isEmpty()


def test_decompresses_gzip_and_rejects_unreadable_files_individually(
    spark, scratch, groups, tmp_path, either_path
):
    compressed = gzip.compress(f"\ufeff{HEADER}\r\n{ROW}\r\n".encode())
    cases = {
        "data_group_1.csv.gz": (compressed + gzip.compress(ROW.encode()), "accepted"),
        "data_group_1_unmarked.csv": (compressed, "accepted"),
        "data_group_1_nothing.csv.gz": (gzip.compress(b""), "empty"),
        "data_group_1_cut.csv.gz": (compressed[:-4], "unreadable"),
        "data_group_1_garbled.csv.gz": (
            compressed[:20] + bytes(9) + compressed[29:],
            "unreadable",
        ),
        "data_group_1_withdrawn.csv": (f"{HEADER}\n{ROW}", "unreadable"),
    }
    paths = write_files(
        tmp_path, {name: content for name, (content, _) in cases.items()}
    )
    delivery = find_files(spark, paths, scratch)
    (tmp_path / "data_group_1_withdrawn.csv").unlink()
    validated = validation.validate(delivery, groups, scratch)
    assert dict(collect_sorted_tuples(validated.verdicts, "file_path", "verdict")) == {
        name: v for name, (_, v) in cases.items()
    }
    expected = [
        ("data_group_1.csv.gz", 1),
        ("data_group_1.csv.gz", 2),
        ("data_group_1_unmarked.csv", 1),
    ]
    for df in (validated.readings(), validation.read_text_rows(delivery, scratch)):
        assert collect_sorted_tuples(df, "file_path", "row_no") == expected


def test_file_listing_deduplicates_paths_and_includes_missing_and_empty_files(
    spark, scratch, tmp_path
):
    write_files(
        tmp_path,
        {
            "in/a.csv": f"{HEADER}\n{ROW}",
            "in/deep/er/b.csv": "",
            "in/_SUCCESS": "",
            "c.csv": "x",
        },
    )
    delivery = find_files(
        spark,
        [str(tmp_path / name) for name in ("in", "in/a.csv", "gone.csv")],
        scratch,
    )
    assert collect_sorted_tuples(delivery.files, "file_path", "n_bytes") == [
        ("gone.csv", None),
        ("in/a.csv", len(HEADER) + 1 + len(ROW)),
        ("in/deep/er/b.csv", 0),
    ]
    assert collect_sorted_tuples(
        validation.read_text_rows(delivery, scratch), "file_path", "row_no"
    ) == [("in/a.csv", 1)]


def test_archive_extraction_rejects_path_traversal(scratch):
    with pytest.raises(Exception, match="leads out of the landing folder"):
        _land_files(scratch, {"../escaped.csv": HEADER})


def test_snapshot_reports_list_data_skipped_by_daily_load(scratch, groups):
    def make_reading(day_offset: int, turbine_id: int, power: float | None) -> tuple:
        return at(days=day_offset), turbine_id, 5, 90, power

    contents = {
        f"data_group_1/{day(0)}.csv": csv_text(
            [make_reading(0, 1, 1), make_reading(0, 2, 2), make_reading(0, 3, None)]
        ),
        f"data_group_1/{day(3)}.csv": csv_text(
            [
                make_reading(0, 1, 9),
                make_reading(0, 1, 1),
                make_reading(0, 3, None),
                make_reading(1, 1, 4),
                make_reading(3, 1, 5),
            ]
        ),
        f"data_group_1/{day(1)}.csv": csv_text(
            [make_reading(-5, 99, 1), make_reading(1, 1, 4)]
        ),
        "data_group_1/2022-02-30.csv": HEADER,
    }
    validated = snapshots.validate_snapshots(
        _land_files(scratch, contents), groups, scratch
    )
    assert collect_sorted_tuples(
        snapshots.build_snapshot_catalog(validated).drop("folder")
    ) == [
        (day(0), "accepted", 3, False),
        (day(1), "id_out_of_range", None, True),
        (day(2), "not_sent", None, None),
        (day(3), "accepted", 1, False),
    ]
    assert collect_sorted_tuples(
        snapshots.find_ignored_changes(validated).drop("file_path")
    ) == [
        (1, at(), "changed", 1.0, 9.0),
        (1, at(days=1), "added", None, 4.0),
        (2, at(), "removed", 2.0, None),
    ]
