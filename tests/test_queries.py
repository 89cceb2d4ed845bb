"""Compare each query with its reference SQL, where one exists, on sample, adversarial and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gustline.operators.series import MIN_HOT_ROWS_SETTING
from gustline.queries.catalog import QUERIES
from gustline.sources.csv_files import WHOLE_FILE_BYTES_SETTING
from gustline.sources.dataset import TABLE_SCHEMAS
from tests.hostile_fleet import generate_adversarial_tables
from tests.support import (
    assert_same_rows,
    run_sql,
    settings,
    get_reference_sql,
    write_tables,
)

FLEETS = [
    "sample",
    *[
        pytest.param(fleet, marks=pytest.mark.thorough)
        for fleet in ("hostile", "cut up", "empty")
    ],
]
LOW_SPLIT_THRESHOLDS_CONF = {MIN_HOT_ROWS_SETTING: 20, WHOLE_FILE_BYTES_SETTING: 5000}
EMPTY_TABLES = dict.fromkeys(TABLE_SCHEMAS, ())


@pytest.fixture(scope="module", params=FLEETS)
def results(request, spark, data_root, tmp_path_factory):
    """Return the dataset directory and a future for each selected query. Queries run concurrently for speed."""
    if request.param == "sample":
        data_dir = f"{data_root}/sf0.01"
    else:
        tables = (
            EMPTY_TABLES
            if request.param == "empty"
            else generate_adversarial_tables(seed=1)
        )
        data_dir = write_tables(tmp_path_factory.mktemp("fleet"), tables)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(
        spark, LOW_SPLIT_THRESHOLDS_CONF if request.param == "cut up" else {}
    ), ThreadPoolExecutor(4) as pool:
        return data_dir, {
            name: pool.submit(run_query, name)
            for name in reversed(QUERIES)
            if name in selected
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(get_reference_sql(name), data_dir))


@pytest.mark.parametrize(
    "name",
    ["quarantine_readings", "outliers_iqr_flag", "validated_ingest", "load_audit"],
)
def test_core_queries_match_reference_sql_on_adversarial_data_with_low_split_thresholds(
    spark, tmp_path, name
):
    data_dir = write_tables(tmp_path, generate_adversarial_tables(seed=3))
    with settings(spark, LOW_SPLIT_THRESHOLDS_CONF):
        assert_same_rows(
            QUERIES[name](spark, data_dir).toArrow(),
            run_sql(get_reference_sql(name), data_dir),
        )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_estimation_queries_return_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path, EMPTY_TABLES)).collect() == []
