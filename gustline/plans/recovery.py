"""Fault injection to show that a load that fails between writes can be recovered by rerunning it."""

import logging
from collections.abc import Callable
from dataclasses import replace

from gustline.plans.loads import LoadReport
from gustline.sources.keyed_table import KeyedTable
from gustline.sources.store import Store

logger = logging.getLogger(__name__)


class TableUnavailableError(OSError):
    """Raised when a table is temporarily unavailable for writes."""


class UnavailableTable(KeyedTable):
    """A table whose inserts always fail, simulating a storage outage."""

    def insert(self, *args, **kwargs):
        raise TableUnavailableError(f"cannot write to {self.path}")


def with_outage(store: Store, table: str) -> Store:
    """Return a copy of ``store`` in which inserts into one table, such as ``"summaries"``, fail."""
    return replace(store, **{table: UnavailableTable(**vars(getattr(store, table)))})


def simulate_restart(
    store: Store, load_fn: Callable[[Store], LoadReport]
) -> LoadReport:
    """Run ``load_fn`` with the summary table unavailable, so it fails after writing readings, then rerun it."""
    try:
        load_fn(with_outage(store, "summaries"))
    except TableUnavailableError as error:
        logger.error(
            "The load failed after writing its readings (%s); starting it again", error
        )
    return load_fn(store)
