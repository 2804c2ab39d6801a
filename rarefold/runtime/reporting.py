"""Write small summary tables to the job log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from rarefold.runtime.sizing import collect_bounded

log = logging.getLogger("rarefold")

MAX_REPORT_ROWS = 1000


def log_summary(title: str, summary: DataFrame) -> list[Row]:
    """Write a summary table to the job log, one line per row, and return its rows."""
    rows = collect_bounded(summary, MAX_REPORT_ROWS, f"rows in the report '{title}'")
    lines = (
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in rows
    )
    log.info("%s\n  %s", title, "\n  ".join(lines))
    return rows
