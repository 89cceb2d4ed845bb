"""Report file validation errors and warnings to operators and data providers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat_ws, count, substring_index

from gustline.sources.folders import ScratchSpace
from gustline.sources.store import Store

logger = logging.getLogger(__name__)


def report_notices(store: Store, notices: DataFrame, scratch: ScratchSpace) -> None:
    """Write all notices to the store, and log a count and one example per notice type."""
    notices = scratch.stage(notices)
    example_agg = F.min(concat_ws(": ", "file_path", "notice")).alias("example")
    type_stats = (
        notices.groupBy("is_rejected", substring_index("notice", " ", 1).alias("name"))
        .agg(count("*").alias("total"), example_agg, collect_set("date").alias("dates"))
        .collect()
    )
    if type_stats:
        store.notices.insert(
            notices,
            unique=True,
            dates={date for row in type_stats for date in row.dates},
        )
    for is_rejected, name, total, example, _ in sorted(type_stats, reverse=True):
        heading = "Files rejected" if is_rejected else "Warnings"
        logger.warning(
            "%s for %s: %d, such as %s (all are in %s)",
            heading,
            name,
            total,
            example,
            store.notices.path,
        )
