"""Run reports, written to the ``courtline`` logger."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("courtline")


def report_counts(label: str, df: DataFrame, group_col: str) -> dict:
    """Log and return row counts by ``group_col``, a low-cardinality column such as a date."""
    counts = dict(df.groupBy(group_col).count().collect())
    summary = ", ".join(
        f"{value}: {counts[value]}" for value in sorted(counts, key=str)
    )
    log.info("%s: %s", label, summary or "none")
    return counts
