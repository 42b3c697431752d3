"""Single-pass aggregation of small matrices over a DataFrame, used to fit linear models."""

from collections.abc import Callable, Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.runtime.session import compiled_stages

MIN_ROWS_PER_TASK = 15_000
MAX_ROWS_PER_TASK = 1_000_000
MAX_SMALL_TASKS = 256
ROWS_PER_TREE_TASK = 250_000
MAX_SMALL_TREE_TASKS = 12
ROWS_PER_SCORING_TASK = 60_000


def sum_over_batches(
    rows: DataFrame,
    aggregate_batch: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``aggregate_batch(batch)`` over a DataFrame of doubles. Nulls are passed as NaN.

    Each task sums its own batches and Spark adds the partial sums, so the driver receives one
    array of ``shape`` regardless of input size. ``aggregate_batch`` must be a local function that
    only uses NumPy, so that executors do not need this package installed.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += aggregate_batch(
                np.asarray(batch.to_tensor(null_to_nan=True, row_major=False))
            )
        yield pa.record_batch({"slot": np.arange(total.size), "value": total.ravel()})

    sums_df = (
        rows.mapInArrow(sum_partition, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    with compiled_stages(rows.sparkSession):
        indices, values = sums_df.toArrow().columns
    result = np.zeros(prod(shape))
    result[indices.to_numpy()] = values.to_numpy()
    return result.reshape(shape)


def training_partitions(row_count: int) -> int:
    """Return the number of partitions to train on.

    It depends only on the row count, so a seeded fit is reproducible on any cluster.
    """
    small_tasks = min(ceil(row_count / MIN_ROWS_PER_TASK), MAX_SMALL_TASKS)
    return max(1, small_tasks, ceil(row_count / MAX_ROWS_PER_TASK))


def tree_partitions(row_count: int) -> int:
    """Like ``training_partitions``, but use fewer because tree models make many passes."""
    small_tasks = min(training_partitions(row_count), MAX_SMALL_TREE_TASKS)
    return max(small_tasks, ceil(row_count / ROWS_PER_TREE_TASK))


def partition_for_scoring(fold_df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a fold into partitions large enough to justify sending the model to each task.

    A filtered DataFrame keeps all of its parent's partitions, each with a fraction of the rows.
    """
    return fold_df.coalesce(max(1, ceil(row_count / ROWS_PER_SCORING_TASK)))
