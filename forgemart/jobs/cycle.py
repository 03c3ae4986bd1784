"""Unattended end-to-end pipeline run, from the landing directory to the published star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from forgemart.jobs import load
from forgemart.jobs.refresh import StarSchemaError, refresh_star
from forgemart.schemas import FACT_EVENTS, RAW_EVENTS
from forgemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Load outcomes for the pending files, and table row counts after the run."""

    loaded_files: list[str]
    damaged_files: list[str]
    missing_files: list[str]
    refresh_error: str | None
    raw_total: int
    fact_total: int

    @property
    def failed_count(self) -> int:
        return len(self.damaged_files) + len(self.missing_files)

    @property
    def succeeded(self) -> bool:
        return not self.failed_count and self.refresh_error is None

    def counts(self) -> dict[str, int | bool]:
        """Return run metrics for logging or monitoring."""
        return {
            "pending_count": len(self.loaded_files) + self.failed_count,
            "success_count": len(self.loaded_files),
            "failed_count": self.failed_count,
            "missing_count": len(self.missing_files),
            "raw_total": self.raw_total,
            "fact_total": self.fact_total,
            "succeeded": self.succeeded,
        }


def run_cycle(
    warehouse: Warehouse,
    landing_dir: str,
    start: date = load.DEFAULT_START,
    end: date = load.DEFAULT_END,
) -> RunReport:
    """Attempt to load every pending file in a date range, then refresh the star schema.

    The refresh runs even if files fail to load. If it fails, the loaded events are retained and
    the star schema is unchanged. The warehouse is the only state shared between runs.
    """
    files = load.load_window(warehouse, landing_dir, start, end).files
    refresh_error = None
    try:
        refresh_star(warehouse)
    except StarSchemaError as error:
        log.error("The star schema was not refreshed: %s", error)
        refresh_error = str(error)

    def get_filenames(outcome: str) -> list[str]:
        return [file.filename for file in files if file.outcome == outcome]

    snapshot = warehouse.snapshot()
    row_counts = (snapshot.read(table).count() for table in (RAW_EVENTS, FACT_EVENTS))
    file_lists = (
        get_filenames(outcome) for outcome in (load.LOADED, load.FAILED, load.MISSING)
    )
    return RunReport(*file_lists, refresh_error, *row_counts)
