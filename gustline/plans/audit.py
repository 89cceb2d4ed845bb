"""Load auditing: counts of the rows removed by cleaning and the rows inserted from each file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from gustline.operators.series import first_per_key
from gustline.operators.validation import ACCEPTED, NO_DATA
from gustline.sources.keyed_table import KeyScope, KeyedTable

# Maps each count column to the rejection reason it counts after deduplication. Clean rows have a null reason.
OUTCOMES = {
    "n_without_key": "null_key",
    "n_incomplete": "missing_sensor",
    "n_out_of_limits": "out_of_limits",
    "n_outliers": "outlier",
    "n_clean": None,
}


@dataclass(frozen=True)
class CleaningCounts:
    """Row counts by cleaning outcome. Each row is counted once, under the first stage that removes it."""

    n_duplicates: int = 0
    n_without_key: int = 0
    n_incomplete: int = 0
    n_out_of_limits: int = 0
    n_outliers: int = 0
    n_clean: int = 0


def outcome_count_aggs() -> list[Column]:
    """Return one count aggregate over screened rows for each entry in ``OUTCOMES``."""
    return [
        count_if(col("reason").eqNullSafe(reason)).alias(name)
        for name, reason in OUTCOMES.items()
    ]


def outcome_sum_aggs() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in OUTCOMES]


def count_new_rows_by_file(
    table: KeyedTable, df: DataFrame, order_by: Sequence[str], key_scope: KeyScope
) -> DataFrame:
    """Count the new keys per ``source``. A key in several sources is attributed to the first by ``order_by``."""
    new_keys = df.select(*table.key, *order_by).join(
        table.read(key_scope), list(table.key), "left_anti"
    )
    return first_per_key(new_keys, table.key, order_by).groupBy("source").count()


def audit_files(
    verdicts: DataFrame, outcomes: DataFrame, insert_counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each file's ``status``, row counts by outcome, and new row count per table in ``insert_counts``.

    All counts are 0 for a file with no rows to load, and null for a rejected file.
    """
    count_dfs = [outcomes.groupBy("source").agg(*outcome_sum_aggs())]
    count_dfs += [
        df.withColumnRenamed("count", f"n_new_{table}")
        for table, df in insert_counts.items()
    ]
    count_cols = [name for df in count_dfs for name in df.columns[1:]]
    files = verdicts.withColumn("source", col("file_path"))
    joined = reduce(
        lambda acc, df: acc.join(df, "source", "left"), count_dfs, files
    ).fillna(0, count_cols)

    is_accepted = col("verdict") == ACCEPTED
    n_rows = col("n_kept")
    counts = {"n_rows": n_rows, "n_duplicates": n_rows - sum(map(col, OUTCOMES))} | {
        c: col(c) for c in count_cols
    }
    status = (
        when(~is_accepted, col("verdict"))
        .when(n_rows == 0, NO_DATA)
        .otherwise("loaded")
    )
    metrics = (when(is_accepted, count).alias(name) for name, count in counts.items())
    return joined.select("file_path", status.alias("status"), *metrics)
