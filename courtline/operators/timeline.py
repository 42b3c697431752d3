"""Skew-aware window computations that split hot keys across tasks.

A regular key, such as a player with a career of games, is one window partition. A hot key, with
more rows than ``spark.courtline.maxRowsPerKey``, is split into contiguous ranges that are computed
separately and combined to give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from courtline.operators.joins import having_keys, anti_join
from courtline.runtime.scratch import materialize, create_small_dataframe

MAX_ROWS_CONF_KEY = "spark.courtline.maxRowsPerKey"
DEFAULT_MAX_ROWS = 50_000
HOT_KEY_COUNT_THRESHOLD = 1000
ROWS_PER_TASK = 250_000

Computation = Callable[[DataFrame, "Timeline"], DataFrame]


def max_rows_per_key(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROWS_CONF_KEY, str(DEFAULT_MAX_ROWS)))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for a bounded-memory sort, or ``None`` if one per core suffices.

    AQE sizes partitions by compressed bytes, but sorting needs at least ten times that much memory.
    """
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by key using a count from ``estimate_sort_partitions``; no-op if ``None``."""
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


@dataclass(frozen=True)
class Timeline:
    """Window partition keys, a total order within each key, and hot keys too large for one task."""

    keys: Sequence[str]
    order: Sequence[str]
    hot_keys: DataFrame | None = None
    max_rows: int = DEFAULT_MAX_ROWS
    all_hot: bool = False
    tasks: int | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Detect hot keys in one pass over the key columns of ``rows`` or any superset."""
        max_rows = max_rows_per_key(rows.sparkSession)
        counts_df = rows.groupBy(*keys).count()
        is_hot = col("count") > max_rows
        hot_df = counts_df.filter(is_hot).select(*keys)
        # All regular keys fall into a single null group, which sorts first.
        groups_df = counts_df.groupBy(when(is_hot, struct(*keys)).alias("key")).sum(
            "count"
        )
        sizes = dict(groups_df.orderBy("key").take(HOT_KEY_COUNT_THRESHOLD + 2))
        num_partitions = estimate_sort_partitions(rows.sparkSession, sizes.pop(None, 0))
        if len(sizes) > HOT_KEY_COUNT_THRESHOLD:
            return cls(keys, order, materialize(hot_df), max_rows)
        hot_keys_df = (
            create_small_dataframe(rows.sparkSession, sizes, hot_df.schema)
            if sizes
            else None
        )
        return cls(keys, order, hot_keys_df, max_rows, tasks=num_partitions)

    def over(self, frame: str = "", restart_on: Sequence[str] = ()) -> str:
        """Return the SQL ``OVER`` clause for this timeline."""
        return _over_clause([*self.keys, *restart_on], self.order, frame)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so downstream per-key steps share one shuffle."""
        if self.hot_keys is not None:
            return rows
        if self.tasks:
            return rows.repartition(self.tasks, *self.keys)
        return rows.repartition(*self.keys)

    def apply(self, rows: DataFrame, transform: Computation) -> DataFrame:
        """Apply ``transform`` to regular and hot keys separately, each with its own timeline.

        Combine several steps in one ``transform`` to split the input only once.
        """
        if self.hot_keys is None:
            return transform(rows, self)
        regular = replace(self, hot_keys=None)
        return transform(
            anti_join(rows, self.hot_keys, self.keys), regular
        ).unionByName(
            transform(
                having_keys(rows, self.hot_keys, self.keys),
                replace(regular, all_hot=True),
            )
        )

    def with_neighbours(
        self, rows: DataFrame, transform: Computation, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        ``transform`` must add them using the window clauses of the timeline passed to it.
        """

        def add_columns(subset_df: DataFrame, timeline: Timeline) -> DataFrame:
            if timeline.all_hot:
                return timeline._in_overlapping_blocks(
                    subset_df, transform, before, after
                )
            return transform(subset_df, timeline)

        return self.apply(rows, add_columns)

    def with_running_sums(
        self,
        rows: DataFrame,
        amounts: Mapping[str, str],
        restart_on: Sequence[str] = (),
        include_current: bool = True,
    ) -> DataFrame:
        """Add a running sum of each named SQL expression; null where the window frame is empty."""

        def add_sums(subset_df: DataFrame, timeline: Timeline) -> DataFrame:
            sum_fn = running_sums if timeline.all_hot else _with_running_sums
            return sum_fn(
                subset_df,
                [*self.keys, *restart_on],
                self.order,
                amounts,
                include_current,
            )

        return self.apply(rows, add_sums)

    def _in_overlapping_blocks(
        self, rows: DataFrame, transform: Computation, before: int, after: int
    ) -> DataFrame:
        """Transform each key in blocks, replicating rows near a boundary to the adjacent block."""

        def block_id_sql(offset: int) -> str:
            return f"greatest(_position + {offset}, 0) div {self.max_rows}"

        numbered_df = running_sums(rows, self.keys, self.order, {"_position": "1"})
        block_ids = F.expr(
            f"explode(sequence({block_id_sql(-after)}, {block_id_sql(before)}))"
        )
        block_timeline = Timeline([*self.keys, "_block"], self.order)
        result_df = transform(
            numbered_df.withColumn("_block", block_ids), block_timeline
        )
        return result_df.filter(f"_block = {block_id_sql(0)}").drop(
            "_block", "_position"
        )


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, str],
    include_current: bool = True,
) -> DataFrame:
    """Compute running sums over a few large keys, or over the whole table if ``keys`` is empty.

    The rows are range-partitioned and materialized so that a retry cannot change the partition
    boundaries. Each range is summed independently, seeded with an offset row that holds the total
    of the preceding ranges.
    """
    ranges_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumns({name: F.expr(expr) for name, expr in amounts.items()})
    sum_cols = {name: name for name in amounts}
    totals_df = ranges_df.groupBy(*keys, "_range").agg(
        *(F.sum(c).alias(c) for c in amounts)
    )
    offsets_df = _with_running_sums(
        totals_df, keys, ["_range"], sum_cols, include_current=False
    )
    seeded_df = ranges_df.withColumn("_is_row", lit(True)).unionByName(
        offsets_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    sums_df = _with_running_sums(
        seeded_df, [*keys, "_range"], ["_is_row", *order], sum_cols, include_current
    )
    return sums_df.filter("_is_row").drop("_range", "_is_row")


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str) -> str:
    """Build a SQL ``OVER`` clause, omitting partition keys from ``ORDER BY``.

    This lets a window that restarts on a prefix of ``order`` reuse the existing sort.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(c for c in order if c not in keys)} {frame})"


def _with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, str],
    include_current: bool,
) -> DataFrame:
    frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
    window = _over_clause(
        keys, order, f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    )
    return rows.withColumns(
        {name: F.expr(f"sum({x}) {window}") for name, x in amounts.items()}
    )
