"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Each rule is an upper bound on one text statistic. A stratum's cutoffs are the nominal ``limits`` scaled by a single
multiplier (``leniency``) from a fixed grid. The rules are not fitted, so all labelled documents serve as a holdout set.

For each multiplier, an exact binomial test checks that the rules' combined false rejection rate in the stratum is
below the target. Each stratum uses fixed-sequence testing, from lenient to strict, stopping at the first failure,
with a Bonferroni correction across strata. The guarantee therefore holds simultaneously for all passing cutoffs, so
any of them can be selected using the same labels (Learn then Test; Angelopoulos et al., 2021).
"""

import math
from collections.abc import Mapping
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count_if,
    lit,
    size,
    struct,
    when,
)

from gustline.llm.columns import temp_column_names, materialize
from gustline.llm.text_statistics import statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
NOMINAL_LIMITS = {
    "symbol_share": 0.1,
    "punctuation_share": 0.25,
    "capital_share": 0.5,
    "digit_share": 0.5,
    "dup_line_share": 0.75,
    "word_length": 15.0,
}
# Geometric grid from 8 times the nominal limits down to 1/8.
LIMIT_MULTIPLIERS = tuple(2 ** (step / 16) for step in range(48, -49, -1))


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive to use for calibration. True for null and empty texts."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _limit_ratios(counts: Column, limits: Mapping[str, float]) -> dict[str, Column]:
    stats = statistics(counts)
    return {name: stats[name] / limit for name, limit in limits.items()}


def rate_is_below(failures: int, trials: int, rate: float, significance: float) -> bool:
    """Return whether an exact binomial (Clopper-Pearson) test rejects a true failure rate of ``rate`` or higher."""
    if failures >= trials * rate:
        return False
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    )
    p_value = term = math.exp(
        log_binom_coeff
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )
    while failures and term > p_value * 1e-17:
        term *= failures / (trials - failures + 1) * (1 - rate) / rate
        p_value, failures = p_value + term, failures - 1
    return p_value <= significance


def calibrate(
    holdout: DataFrame,
    stratum_col: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    limits: Mapping[str, float] = NOMINAL_LIMITS,
) -> DataFrame:
    """Calibrate cutoffs on all of ``holdout``, which has ``counts``, ``label`` (1: good, 0: bad) and ``stratum_col``.

    With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good documents that
    pass the base rules, in all strata simultaneously. Among the multipliers that pass the test, the one with the
    fewest holdout errors is selected, taking the middle one on ties.

    Returns ``stratum`` (as a string), ``leniency``, ``n_good``, ``n_good_rejected`` and ``limits``. ``leniency`` is
    null if there are too few labels to validate any cutoff. Null is treated as its own stratum, rows with other
    labels are ignored, and rows are not deduplicated. Each UDF call receives only one stratum's histogram over the grid.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    counts = col("counts")
    max_ratio = array_max(array(*_limit_ratios(counts, limits).values()))
    n_multipliers_passed = size(
        F.filter(
            lit(list(LIMIT_MULTIPLIERS)), lambda multiplier: col("worst") <= multiplier
        )
    )
    histograms = materialize(
        holdout.where(col("label").isin(0, 1) & ~fails_base_rules(counts))
        .select(
            col(stratum_col).cast("string").alias("stratum"),
            "label",
            max_ratio.alias("worst"),
        )
        .groupBy("stratum", n_multipliers_passed.alias("survived"))
        .agg(
            count_if(col("label") == 1).alias("good"),
            count_if(col("label") == 0).alias("bad"),
        )
    )
    significance = (1 - confidence) / max(
        histograms.select("stratum").distinct().count(), 1
    )

    def select_multiplier(histogram: pd.DataFrame) -> pd.DataFrame:
        good_rejected, bad_rejected = (
            np.bincount(
                histogram["survived"], histogram[label], len(LIMIT_MULTIPLIERS) + 1
            )
            .cumsum()
            .astype(np.int64)
            for label in ("good", "bad")
        )
        n_good = int(good_rejected[-1])
        passed_tests = takewhile(
            lambda n_rejected: rate_is_below(
                n_rejected, n_good, max_false_rejection, significance
            ),
            good_rejected[:-1],
        )
        gain = (bad_rejected - good_rejected)[: len(list(passed_tests))]
        selection = {"leniency": None, "n_good_rejected": 0}
        if gain.size:
            best_indices = np.flatnonzero(gain == gain.max())
            selection = {
                "leniency": LIMIT_MULTIPLIERS[best_indices[len(best_indices) // 2]],
                "n_good_rejected": good_rejected[best_indices[len(best_indices) // 2]],
            }
        return histogram[["stratum"]].head(1).assign(n_good=n_good, **selection)

    schema = "stratum string, leniency double, n_good long, n_good_rejected long"
    nominal_limits = struct(
        *(lit(float(limit)).alias(name) for name, limit in limits.items())
    )
    return materialize(
        histograms.groupBy("stratum")
        .applyInPandas(select_multiplier, schema)
        .withColumn("limits", nominal_limits)
    )


def apply_rules(
    docs: DataFrame, counts: Column, stratum_col: str, cutoffs: DataFrame
) -> DataFrame:
    """Apply the ``cutoffs`` for each row's stratum, adding ``base_failed``, ``broken_rules`` and ``kept`` columns.

    ``counts`` is a ``text_counts`` struct. A value equal to its cutoff passes. Strata without cutoffs are checked
    against the base rules only. Duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    counts_col, join_key, cutoffs_col = temp_column_names(
        docs, "counts", "stratum", "cutoffs"
    )
    cutoffs_by_stratum = cutoffs.select(
        col("stratum").alias(join_key), struct("leniency", "limits").alias(cutoffs_col)
    )
    limits = {
        name: col(cutoffs_col)["limits"][name]
        for name in cutoffs.schema["limits"].dataType.names
    }
    ratios = _limit_ratios(col(counts_col), limits)
    violations = [
        when(ratio > col(cutoffs_col)["leniency"], name)
        for name, ratio in ratios.items()
    ]
    return (
        docs.withColumn(counts_col, counts)
        .join(
            cutoffs_by_stratum,
            col(stratum_col).cast("string").eqNullSafe(col(join_key)),
            "left",
        )
        .withColumns(
            {
                "base_failed": fails_base_rules(col(counts_col)),
                "broken_rules": array_compact(array(*violations)),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop(counts_col, join_key, cutoffs_col)
    )
