"""Rolling and season-to-date means before each game day, computed in one pass over sorted games.

Window functions would need four steps, each copying every row with dozens of mean columns. This
implementation sums the same values in the same order, using NumPy arrays.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.operators.timeline import Timeline


def mean_columns(stats: Sequence[str]) -> list[str]:
    return [
        f"{stat}_{suffix}" for stat in stats for suffix in ("three_gm_avg", "season")
    ]


def prior_means(
    df: DataFrame,
    timeline: Timeline,
    stats: Sequence[str],
    keep_cols: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Return ``keep_cols``, ``prior_game_id`` and each stat's means through that prior game.

    The means cover the last ``lookback`` games and the season to date, and are null if there are
    too few games. Each task buffers one batch and one entity's games, so hot keys are unsupported.
    """
    value_cols = [f"_value_{i}" for i in range(len(stats))]
    numbered_df = df.selectExpr(
        *keep_cols,
        f"row_number() {timeline.over()} AS _number",
        "game_id AS _game",
        "season_start_year AS _season",
        "unix_date(game_date) AS _day",
        *(
            f"double({stat}) AS {value_col}"
            for stat, value_col in zip(stats, value_cols)
        ),
    )
    mean_exprs = (f"double(null) AS {name}" for name in mean_columns(stats))
    schema = df.selectExpr(
        *keep_cols, "game_id AS prior_game_id", *mean_exprs
    ).schema.toNullable()
    output_cols = schema.names

    def rebatch_by_entity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            if len(entity_starts := np.flatnonzero(batch["_number"].to_numpy() == 1)):
                yield pa.Table.from_batches(
                    [*buffer, batch.slice(0, entity_starts[-1])]
                )
                buffer, batch = [], batch.slice(entity_starts[-1])
            buffer.append(batch)
        if buffer:
            yield pa.Table.from_batches(buffer)

    def compute_means(table: pa.Table) -> pa.Table:
        row_num, season, day = (
            table[name].to_numpy() for name in ("_number", "_season", "_day")
        )
        new_season = (row_num == 1) | (season != np.roll(season, 1))
        new_day = new_season | (day != np.roll(day, 1))
        indices = np.arange(len(table))
        season_start, day_start = np.maximum.accumulate(
            indices * [new_season, new_day], axis=1
        )
        prior_idx = np.maximum(day_start - 1, 0)
        prior_count = row_num[day_start] - 1
        stat_values = 0.0 + np.array(
            [table[value_col].to_numpy() for value_col in value_cols]
        )
        cumsums = np.empty_like(stat_values)
        for start, end in pairwise([*np.flatnonzero(new_season), len(table)]):
            np.add.accumulate(
                stat_values[:, start:end], axis=1, out=cumsums[:, start:end]
            )
        season_games = prior_idx - season_start[prior_idx] + 1
        prior_game_ids = table["_game"].take(pa.array(prior_idx, mask=prior_count < 1))
        columns = [*table.select(keep_cols).columns, prior_game_ids]
        for values, cumsum in zip(stat_values, cumsums):
            total = sum(
                values.take(prior_idx - i, mode="clip")
                for i in reversed(range(lookback))
            )
            columns.append(pa.array(total / lookback, mask=prior_count < lookback))
            columns.append(
                pa.array(cumsum[prior_idx] / season_games, mask=prior_count < 1)
            )
        return pa.table(columns, names=output_cols).combine_chunks()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in filter(len, rebatch_by_entity(batches)):
            yield from compute_means(table).to_batches()

    # The row_number window leaves each entity's games contiguous and sorted within a partition.
    return numbered_df.mapInArrow(process_partition, schema)
