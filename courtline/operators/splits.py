"""Chronological and random train/test splits.

A chronological split needs only its boundary rows, which avoids a global sort and row numbering.
The ordering columns are scanned up to three times, so the input should be cheap to read.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from courtline.functions import ColumnOrName
from courtline.operators.timeline import Timeline, max_rows_per_key
from courtline.runtime.scratch import create_small_dataframe

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = Fraction(4, 5)
FOLDS = 5
SEED = 42


class ChronologicalIndex:
    """Zero-based index over totally ordered rows. The first ordering column must be a date."""

    def __init__(self, rows: DataFrame, order: Sequence[str]):
        self._rows = rows.select(*order)
        self._day, *self._within_day = order
        self._rows_per_day = dict(sorted(rows.groupBy(self._day).count().collect()))
        self.days = list(self._rows_per_day)
        self._day_starts = [0, *accumulate(self._rows_per_day.values())]
        self.size = self._day_starts[-1]

    def day_at(self, position: int) -> date:
        return self.days[bisect_right(self._day_starts, position) - 1]

    def before(self, positions: Sequence[int]) -> list[Column]:
        """Return one predicate per position, matching exactly the rows before it."""
        boundary_rows = self._rows_at(
            [position for position in positions if position < self.size]
        )
        return [
            _precedes(boundary_rows[p]) if p in boundary_rows else lit(True)
            for p in positions
        ]

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add each row's one-based ``position`` in the table. ``rows`` must cover complete days."""
        timeline = Timeline([self._day], self._within_day)
        if max(self._rows_per_day.values(), default=0) > max_rows_per_key(
            rows.sparkSession
        ):
            timeline = Timeline.measure(rows, timeline.keys, timeline.order)
        schema = f"{self._day} date, _start long"
        offsets_df = create_small_dataframe(
            rows.sparkSession, zip(self.days, self._day_starts), schema
        )
        return (
            timeline.with_running_sums(rows, {"_number": "1"})
            .join(offsets_df, self._day)
            .select(*rows.columns, expr("_start + _number AS position"))
        )

    def _rows_at(self, positions: Sequence[int]) -> dict[int, Row]:
        if not positions:
            return {}
        days_df = self._rows.filter(col(self._day).isin(*map(self.day_at, positions)))
        matched_df = self.numbered(days_df).filter(
            (col("position") - 1).isin(*positions)
        )
        return dict(
            matched_df.select(expr("position - 1"), struct(*days_df.columns)).collect()
        )


def _precedes(boundary_row: Row) -> Column:
    is_before = lit(False)
    for name, value in reversed(boundary_row.asDict().items()):
        is_before = (col(name) < value) | ((col(name) == value) & is_before)
    return is_before


def split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST)


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(f"split = '{TRAIN}'")


def holdout_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(f"split = '{TEST}'")


def ordered_split(
    index: ChronologicalIndex, train_fraction: Fraction = TRAIN_FRACTION
) -> Column:
    """Label the first ``floor(train_fraction * n)`` rows ``train`` and the rest ``test``."""
    (is_train,) = index.before([int(train_fraction * index.size)])
    return split_label(is_train)


def numbered_split(
    rows: DataFrame, order: Sequence[str], train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add a one-based ``position``, ``split``, and ``day_split`` (aligned to a day boundary)."""
    index = ChronologicalIndex(rows, order)
    train_size = int(train_fraction * index.size)
    is_train_day = lit(True)
    if train_size < index.size:
        is_train_day = col(order[0]) < index.day_at(train_size)
    return index.numbered(rows).withColumns(
        {
            "split": split_label(col("position") <= train_size),
            "day_split": split_label(is_train_day),
        }
    )


def uniform_hash(keys: Sequence[ColumnOrName], seed: int = SEED) -> Column:
    """Hash the seed and the row's key to a deterministic, uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def random_holdout(
    keys: Sequence[str], test_fraction: float = 0.2, seed: int = SEED
) -> Column:
    """Return a holdout predicate that is deterministic across runs and partitionings."""
    return uniform_hash(keys, seed) < test_fraction


def block_bounds(row_count: int, num_blocks: int = FOLDS) -> list[int]:
    """Return the boundaries of contiguous blocks of near-equal size, larger blocks first."""
    block_size, remainder = divmod(row_count, num_blocks)
    return [
        block * block_size + min(block, remainder) for block in range(num_blocks + 1)
    ]


def consecutive_folds(
    index: ChronologicalIndex, num_folds: int = FOLDS
) -> list[Column]:
    """Return one predicate per fold, each matching a contiguous block of rows."""
    before_bounds = index.before(block_bounds(index.size, num_folds))
    return [~start & end for start, end in pairwise(before_bounds)]


def expanding_bounds(row_count: int, num_folds: int = FOLDS) -> list[int]:
    """Return bounds of equal-sized test blocks ending at the last row; empty if too few rows."""
    size = row_count // (num_folds + 1)
    return (
        [row_count - (num_folds - fold) * size for fold in range(num_folds + 1)]
        if size
        else []
    )


def expanding_windows(
    index: ChronologicalIndex, num_folds: int = FOLDS
) -> list[tuple[Column, Column]]:
    """Return ``(train, test)`` predicates per fold, training on all rows before the test block."""
    before_bounds = index.before(expanding_bounds(index.size, num_folds))
    return [(start, ~start & end) for start, end in pairwise(before_bounds)]


def with_fold_roles(
    rows: DataFrame, windows: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Explode each row into one row per ``fold`` that uses it, with its train/test ``role``."""
    roles = array(*(when(train, TRAIN).when(test, TEST) for train, test in windows))
    exploded = posexplode(roles.cast("array<string>")).alias("fold", "role")
    return rows.select("*", exploded).filter("role IS NOT NULL")
