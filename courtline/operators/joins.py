"""Joins that handle skewed join keys on the larger side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, isnull, last, struct

from courtline.functions import ColumnOrName
from courtline.operators.ranking import first_per_key


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with skewed keys to a lookup table that was just aggregated to one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffles. The rebalance hint stops Spark from reusing the aggregation's partitioning.
    """
    return rows.join(table.hint("rebalance"), list(keys), how)


def having_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key appears at least once in ``other`` (left semi join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi").selectExpr(
        rows.columns
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not appear in ``other``."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti").selectExpr(
        rows.columns
    )


def asof_join_unique(
    probes: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    on: str,
    tiebreakers: Sequence[ColumnOrName],
    strict: bool = True,
) -> DataFrame:
    """Run ``asof_join`` for ``probes`` that are unique per key and date, skipping the final join.

    Both sides are unioned and sorted within each key, giving at most two rows per date. The latest
    history row is then forward-filled onto each probe.
    """
    value_cols = [column for column in history.columns if column not in (*by, on)]
    deduplicated_df = first_per_key(history, [*by, on], tiebreakers)
    entries_df = deduplicated_df.select(*by, on, struct(*value_cols).alias("_entry"))
    combined_df = probes.unionByName(entries_df, allowMissingColumns=True).withColumn(
        "_is_probe", isnull("_entry")
    )
    window = (
        Window.partitionBy(*by)
        .orderBy(on, desc("_is_probe") if strict else asc("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        combined_df.withColumn("_found", last("_entry", ignorenulls=True).over(window))
        .filter("_is_probe")
        .select(*probes.columns, "_found.*")
    )


def asof_join(
    rows: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    on: str,
    tiebreakers: Sequence[ColumnOrName],
    strict: bool = True,
) -> DataFrame:
    """Join each row to the latest earlier history row for its key; unmatched rows get nulls.

    ``on`` is a date column on both sides. Same-day history rows also match unless ``strict`` is
    set. ``tiebreakers`` orders history rows that share a date. Each distinct key and date is looked
    up only once, however many rows share it.
    """
    probes = rows.select(*by, on).distinct()
    return rows.join(
        asof_join_unique(probes, history, by, on, tiebreakers, strict),
        [*by, on],
        "left",
    )
