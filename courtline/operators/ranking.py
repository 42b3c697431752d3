"""Top-N selection and deduplication by key.

Spark plans a ``row_number`` filter with a literal limit as a group limit on both sides of the
shuffle. Each map task emits at most ``n`` rows per key, so hot keys are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from courtline.functions import ColumnOrName


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``."""
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_num).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Only duplicate rows should tie on ``order``."""
    return first_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def last_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the last ``n`` rows per key. The latest has rank 1, and nulls count as earliest."""
    return first_n_per_key(df, keys, [desc(column) for column in order], n, rank_col)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key."""
    return first_per_key(df, keys, [desc(column) for column in order])
