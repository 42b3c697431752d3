"""Resolve player and team name variants across sources.

The alias table grows with the league, so it has no broadcast hint. Spark broadcasts it while its
measured size allows and otherwise shuffles, applying skew handling to frequently quoted names.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    ifnull,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from courtline.functions.names import display_name, normalize_name, plain_name
from courtline.operators.timeline import (
    HOT_KEY_COUNT_THRESHOLD,
    repartition_by_key,
    max_rows_per_key,
    estimate_sort_partitions,
)
from courtline.runtime.scratch import materialize


def _resolve_alias(
    df: DataFrame, aliases: DataFrame, kind: str, column: str
) -> DataFrame:
    alias_lookup = aliases.filter(col("kind") == kind).selectExpr(
        "alias_name AS _alias", "canonical_name AS _canonical"
    )
    return (
        df.join(alias_lookup, expr(f"{column} = _alias"), "left")
        .withColumn(column, coalesce("_canonical", column))
        .drop("_alias")
    )


def _with_canonical_player_key(
    df: DataFrame, aliases: DataFrame, name_col: str
) -> DataFrame:
    normalized = df.withColumn("player_key", normalize_name(name_col))
    resolved = _resolve_alias(normalized, aliases, "player", "player_key")
    return resolved.withColumn("player_key", expr("nullif(player_key, '')"))


def with_player_key(
    df: DataFrame, aliases: DataFrame, name_col: str = "player"
) -> DataFrame:
    """Add ``player_key``, shared by all variants of a name; null if it normalizes to empty."""
    return _with_canonical_player_key(df, aliases, name_col).drop("_canonical")


def with_valid_player_key(
    df: DataFrame, aliases: DataFrame, name_col: str = "player"
) -> DataFrame:
    """Add ``player_key`` and drop rows where it is null."""
    return with_player_key(df, aliases, name_col).filter("player_key IS NOT NULL")


def build_player_key_lookup(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map distinct ``player_id`` and ``player`` pairs to ``player_key``, excluding null keys.

    Removing accents is slow and keeps Spark from fusing or reordering adjacent operators, so large
    tables join this lookup instead. It is materialized so that Spark decides whether to broadcast
    it from its actual size.
    """
    return materialize(
        with_valid_player_key(df.select("player_id", "player").distinct(), aliases)
    )


def join_player_keys(
    df: DataFrame,
    key_lookup: DataFrame,
    prepartitioned: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Apply the equivalent of ``with_valid_player_key`` by joining a precomputed lookup.

    ``key_lookup`` must come from ``build_player_key_lookup`` on ``df`` or a superset of it.
    If ``df`` is ``prepartitioned`` by ``player_id``, the name is matched with a range predicate,
    since Spark would add an equality to the join key and shuffle again. With ``how="left"``, rows
    without a key are kept.
    """
    lookup = key_lookup.selectExpr("player_id AS _id", "player AS _name", "player_key")
    lookup_name = col("_name")
    player = col("player")
    join_condition = (col("player_id") == col("_id")) & (
        player.between(lookup_name, lookup_name)
        if prepartitioned
        else player == lookup_name
    )
    return df.join(lookup, join_condition, how).selectExpr(*df.columns, "player_key")


def keyed_log(
    df: DataFrame,
    aliases: DataFrame,
    source: DataFrame | None = None,
    how: str = "inner",
    distinct: bool = False,
) -> DataFrame:
    """Add ``player_key`` to quotes or picks; a skew-aware variant of ``join_player_keys``.

    A name with more rows than one task should hold is salted by ``quote_ts``. Adaptive execution
    is not enough here: it measures compressed bytes, and sorting a hot key's rows takes many times
    that size. Pass ``source`` to count names in an upstream DataFrame that is cheaper to read than
    ``df``. With ``how="left"``, rows without a key are kept. With ``distinct``, rows are
    deduplicated within the join's partitions, which avoids a separate shuffle.
    """
    max_rows = max_rows_per_key(df.sparkSession)
    name_counts = (df if source is None else source).groupBy("player").count()
    salt_counts = name_counts.selectExpr(
        "*", f"int(ceil(count / {max_rows})) AS _pieces"
    )
    name_stats = materialize(with_player_key(salt_counts, aliases))
    skewed = name_stats.filter("_pieces > 1").orderBy(desc("_pieces"), "player")
    salts_by_name = dict(
        skewed.selectExpr("ifnull(player, '')", "_pieces").take(HOT_KEY_COUNT_THRESHOLD)
    )
    log_df = df
    lookup = name_stats.filter("player_key IS NOT NULL")
    on = ["player"]
    if salts_by_name:
        is_hot_key = ifnull("player", lit("")).isin(*salts_by_name)
        num_salts = when(is_hot_key, max(salts_by_name.values())).otherwise(1)
        log_df = df.withColumn("_piece", pmod(F.hash("quote_ts"), num_salts))
        lookup = lookup.withColumn("_piece", explode(sequence(lit(0), num_salts - 1)))
        on.append("_piece")
    lookup = lookup.select(*on, "player_key")
    (row_count,) = name_stats.agg(zeroifnull(F.sum("count"))).first()
    num_partitions = estimate_sort_partitions(df.sparkSession, row_count)
    # Repartition even if the lookup is broadcast, or later steps would sort whole file splits.
    log_df = repartition_by_key(log_df, on, num_partitions)
    lookup = repartition_by_key(lookup, on, num_partitions)
    log_df = log_df.distinct() if distinct else log_df
    return log_df.join(lookup, on, how).selectExpr(*df.columns, "player_key")


def normalize_team_code(df: DataFrame, aliases: DataFrame, column: str) -> DataFrame:
    """Replace site-specific team codes in ``column`` with the league's canonical codes."""
    return _resolve_alias(df, aliases, "team", column).drop("_canonical")


def name_directory(sources: Mapping[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """List each raw name in the single-column ``sources`` with its plain, key and display forms."""
    tagged = [
        names.toDF("raw_name").withColumn("source", lit(s))
        for s, names in sources.items()
    ]
    raw_names = (
        reduce(DataFrame.unionByName, tagged)
        .filter("raw_name IS NOT NULL")
        .groupBy("raw_name")
        .agg(count_distinct("source").cast("int").alias("sources"))
    )
    return _with_canonical_player_key(raw_names, aliases, "raw_name").select(
        "raw_name",
        plain_name("raw_name").alias("plain_name"),
        "player_key",
        isnotnull("_canonical").alias("aliased"),
        display_name("player_key").alias("display_name"),
        "sources",
    )
