"""Helpers for selecting, renaming and adding columns by name."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, lit, transform
from pyspark.sql.types import NumericType, StructType

from courtline.functions import ColumnOrName
from courtline.functions.names import HEADER_RENAMES, HEADER_REPLACEMENTS


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] = HEADER_RENAMES
) -> DataFrame:
    """Rename raw feed headers to the library's standard column names."""
    translation_table = str.maketrans(HEADER_REPLACEMENTS)
    names = [column.lower().translate(translation_table) for column in df.columns]
    return df.toDF(*(renames.get(name, name) for name in names))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the schema's types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def suffix_columns(columns: Sequence[str], suffix: str) -> list[str]:
    """Return ``selectExpr`` expressions that append a suffix to each column name."""
    return [f"`{column}` AS `{column}{suffix}`" for column in columns]


def select_feature_columns(
    df: DataFrame, exclude: Collection[str] = (), keywords: Collection[str] = ("",)
) -> list[str]:
    """Return the numeric column names that contain a keyword and are not in ``exclude``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in exclude
        and any(keyword in field.name for keyword in keywords)
    ]


def missing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    existing_cols = set(df.columns)
    return [name for name in names if name not in existing_cols]


def align_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add any missing feature columns, filled with 0."""
    return df.withColumns(
        {name: lit(0.0) for name in missing_columns(df, feature_cols)}
    )


def without_whole_stage_codegen(column: ColumnOrName) -> Column:
    """Wrap a column in an identity expression that disables whole-stage codegen for its projection.

    Whole-stage codegen fuses a stage into one method, which the JVM will not JIT-compile above
    8,000 bytes (about 50 computed columns). Operators with a higher-order function are never fused.
    """
    return get(transform(array(column), lambda value: value), 0)
