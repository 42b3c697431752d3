"""Imputation and scaling with statistics fitted on one DataFrame and applied to another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtline.functions.numbers import sql_double

CONSTANT_TOLERANCE = 1e-9


def stacked(df: DataFrame, columns: Sequence[str], *keep_exprs: str) -> DataFrame:
    """Unpivot ``columns`` into ``place`` (column index) and ``value``, retaining ``keep_exprs``.

    A narrow aggregation over this long format is faster than a wide one over many columns.
    """
    values_sql = ", ".join(f"double(`{column}`)" for column in columns)
    return df.selectExpr(
        f"posexplode(array({values_sql})) AS (place, value)", *keep_exprs
    )


def column_statistics(
    df: DataFrame, columns: Sequence[str], *agg_names: str
) -> dict[str, list]:
    """Compute the named SQL aggregates for each column in a single pass."""
    agg_exprs = (expr(f"{agg_name}(value)") for agg_name in agg_names)
    statistics = {column: [None] * len(agg_names) for column in columns}
    for col_index, *values in (
        stacked(df, columns).groupBy("place").agg(*agg_exprs).collect()
    ):
        statistics[columns[col_index]] = values
    return statistics


def impute_mean(df: DataFrame, columns: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Fill nulls with the column's mean in ``fit_on``; ``imputed`` counts a row's filled values."""
    means = {
        c: mean for c, (mean,) in column_statistics(fit_on, columns, "avg").items()
    }
    null_flags = [
        f"int(`{column}` IS NULL)" for column, mean in means.items() if mean is not None
    ]
    fill_exprs = {
        c: expr(f"coalesce(double(`{c}`), {sql_double(m)})") for c, m in means.items()
    }
    return df.withColumns(
        {**fill_exprs, "imputed": expr(" + ".join(null_flags) or "0")}
    )


def standardize(df: DataFrame, columns: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Convert columns to z-scores using their mean and population standard deviation in ``fit_on``.

    Columns that are constant in ``fit_on`` are centred but not scaled.
    """
    scaled_cols = {}
    for column, (mean, stddev) in column_statistics(
        fit_on, columns, "avg", "stddev_pop"
    ).items():
        divisor = stddev if stddev and stddev >= CONSTANT_TOLERANCE else 1.0
        scaled_cols[column] = expr(
            f"(`{column}` - {sql_double(mean)}) / {sql_double(divisor)}"
        )
    return df.withColumns(scaled_cols)
