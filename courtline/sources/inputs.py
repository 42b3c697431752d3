"""Declared schemas and batch and streaming readers for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtline.functions.numbers import finite_or_null
from courtline.operators.columns import conform_to_schema, normalize_columns
from courtline.stats import FRACTIONAL_STATS, PLAYER_STATS, TEAM_STATS

CATALOG_PREFIX = "catalog:"
BATCH_BYTES_PER_CORE = 128 * 2**20
# By default Spark silently skips files a week older than the newest, which is common in backfills.
MAX_FILE_AGE = "365000d"


def _stat_types(stats: Sequence[str], mins: str) -> dict[str, str]:
    types = {stat: "double" if stat in FRACTIONAL_STATS else "bigint" for stat in stats}
    return {**types, "mins": mins}


PLAYER_LINE_TYPES = {
    "game_id": "string",
    "player_id": "bigint",
    "player": "string",
    "team": "string",
    "game_date": "date",
    **_stat_types(PLAYER_STATS, mins="string"),
}
TEAM_LINE_TYPES = {
    "game_id": "string",
    "team_id": "bigint",
    "team": "string",
    "team_name": "string",
    "game_date": "date",
    "matchup": "string",
    "wl": "string",
    **_stat_types(TEAM_STATS, mins="bigint"),
}


def _ddl_with_loaded_at(column_types: dict[str, str]) -> str:
    return ", ".join([*map(" ".join, column_types.items()), "loaded_at timestamp_ntz"])


_FETCH_DDL = "fetched_at timestamp_ntz, body string"

SCHEMAS = {
    "player_games": _ddl_with_loaded_at(PLAYER_LINE_TYPES),
    "team_games": _ddl_with_loaded_at(TEAM_LINE_TYPES),
    "slate_rosters": "player_id bigint, game_date date, team_id bigint, opponent bigint",
    "prop_quotes": (
        "player string, market string, line string, over_price string, under_price string, "
        "quote_ts timestamp_ntz"
    ),
    "pick_log": (
        "player string, market string, line double, over_price int, under_price int, "
        "quote_ts timestamp_ntz, recommendation string, proba double"
    ),
    "box_payloads": f"payload_id string, game_date date, {_FETCH_DDL}",
    "league_payloads": f"payload_id string, feed string, game_date date, {_FETCH_DDL}",
    "odds_payloads": f"payload_id string, feed string, game_date date, {_FETCH_DDL}",
    "schedule_pages": f"payload_id string, season_start_year int, {_FETCH_DDL}",
    "name_aliases": "alias_name string, kind string, canonical_name string",
    "player_images": "players string, images string",
    "team_logos": "teams string, images string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN and infinity with null.

    The source is the file or directory ``<data_dir>/<name>.parquet``. If ``data_dir`` is
    ``catalog:<database>``, the table is resolved through the session's catalogs instead. Catalog
    tables may still use the feed's column names, such as ``TEAM_ABBREVIATION`` for ``team``.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return _apply_declared_schema(
            spark.read.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"), name
        )
    return _nullify_non_finite(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet input table, picking up files as they land regardless of their age."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    # The file source accepts a single file only if its path is a glob, hence the braces.
    return _nullify_non_finite(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def _apply_declared_schema(df: DataFrame, name: str) -> DataFrame:
    return _nullify_non_finite(
        conform_to_schema(normalize_columns(df), StructType.fromDDL(SCHEMAS[name]))
    )


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )
