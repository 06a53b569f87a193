"""Change feed of the events inserted into and deleted from a raw table since its running counts were last updated.

An appended batch needs no change log because its files are still available. A reload overwrites rows, so it saves
its net changes in `<table>_reloaded`. Unchanged rows cancel out, leaving only the events from a late-arriving
file or a reverted stale load. Changes from consecutive reloads accumulate. A merge is treated as a reload of
specific IDs rather than specific days.
"""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.descriptions import TableDescription
from hourlake.plans.staging import stage
from hourlake.session import checkpoint, session_settings
from hourlake.sources.raw import RawTable

log = logging.getLogger(__name__)

COPIES = "copies"
# Each reload rewrites all accumulated changes. Past this many uncounted reloads, tracking stops and counts are rebuilt.
MAX_UNCOUNTED_RELOADS = 8

_COUNTED = "_COUNTED"
_RELOAD_CHANGES_DESCRIPTION = TableDescription(
    "The copies of each event that the latest reloads added or, if negative, took away."
)


@dataclass(frozen=True)
class ChangeBatch:
    """Staged `events` with a row count delta in COPIES. `has_losses` indicates negative deltas (deletions)."""

    events: DataFrame
    has_losses: bool = False
    has_reloads: bool = False


def stage_with_copies(raw_df: DataFrame, copies: int = 1) -> DataFrame:
    """Stage raw rows as events, with the COPIES column set to `copies`."""
    return stage(raw_df).withColumn(COPIES, F.lit(copies).cast("long"))


class ChangeFeed:
    """Change tracking for one raw table. Only the table's writer may use it."""

    def __init__(self, table: RawTable):
        self.table = table
        self._reloaded = table.companion("reloaded", _RELOAD_CHANGES_DESCRIPTION)

    def since(self, revision: str) -> ChangeBatch | None:
        """Return the changes since `revision`, or None unless they are saved reloads followed by at most one append."""
        if appended := self._appended_since(revision):
            return appended
        from_revision, _, to_revision = (self._reloaded.note() or "").partition(">")
        if (
            not to_revision
            or from_revision != revision
            or not (appended := self._appended_since(to_revision))
        ):
            return None
        delta = self._reloaded.read()
        return ChangeBatch(
            delta.unionByName(appended.events),
            not delta.filter(F.col(COPIES) < 0).isEmpty(),
            has_reloads=True,
        )

    def mark_counted(self) -> None:
        """Set the current revision as the baseline for later reloads. Reloads are not tracked until the first call."""
        self.table.folder.overwrite_json(
            _COUNTED, {"revision": self.table.revision(), "reloads": 0}
        )

    def reloading(self, days: Collection[date]) -> AbstractContextManager[None]:
        """Record the net changes of a `with` block that overwrites source days."""

        def read_days() -> DataFrame:
            return self.table.read().filter(F.col("source_date").isin(list(days)))

        return self.replacing(read_days, read_days)

    @contextmanager
    def replacing(
        self, read_old: Callable[[], DataFrame], read_new: Callable[[], DataFrame]
    ) -> Iterator[None]:
        """Record the net changes of a `with` block that replaces raw rows. If it is interrupted, they are unknown.

        `read_old` is called before the block and `read_new` after it, but only if running counts need the changes.
        """
        base_revision = self._enter_reload()
        pending = base_revision and self.since(base_revision)
        before = (
            _checkpoint_unless_corrupt(
                pending.events.unionByName(stage_with_copies(read_old(), -1))
            )
            if pending
            else None
        )
        yield
        if before is not None and (revision := self.table.revision()) != base_revision:
            changes = before.unionByName(stage_with_copies(read_new()))
            delta = changes.groupBy(*changes.drop(COPIES).columns).agg(
                F.sum(COPIES).alias(COPIES)
            )
            self._reloaded.replace(
                delta.filter(F.col(COPIES) != 0), note=f"{base_revision}>{revision}"
            )

    def forget(self) -> None:
        """Purge the saved changes and force a rebuild of counts they corrected, which still refer to deleted events."""
        if self._reloaded.note():
            self.table.renew_revision()
            self._reloaded.replace(self._reloaded.read().limit(0))
        self._reloaded.forget_previous()

    def _enter_reload(self) -> str | None:
        """Increment the reload counter and return the baseline revision, or None if changes are not being tracked."""
        marker = self.table.folder.read_json(_COUNTED)
        if not marker or marker["reloads"] >= MAX_UNCOUNTED_RELOADS:
            return None
        self.table.folder.overwrite_json(
            _COUNTED, marker | {"reloads": marker["reloads"] + 1}
        )
        return marker["revision"]

    def _appended_since(self, revision: str) -> ChangeBatch | None:
        rows = (
            self.table.read_files([])
            if revision == self.table.revision()
            else self.table.appended_since(revision)
        )
        return None if rows is None else ChangeBatch(stage_with_copies(rows))


def _checkpoint_unless_corrupt(rows: DataFrame) -> DataFrame | None:
    """Checkpoint `rows`, or return None if a file is corrupt so that the reload repairing it can proceed."""
    try:
        # Pruning the empty side of a union can leave the checkpoint with constraints on columns it does not have.
        with session_settings(
            rows.sparkSession, {"spark.sql.constraintPropagation.enabled": "false"}
        ):
            return checkpoint(rows)
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        log.warning(
            "A file that is about to be replaced cannot be read, so the running counts will start over."
        )
        return None
