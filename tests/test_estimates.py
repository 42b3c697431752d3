"""Test that approximate aggregates and random splits stay within their error bounds."""

import numpy as np
import pyarrow as pa

from courtline.jobs.datasets import seeded_holdout_split
from courtline.jobs.quotes import (
    PERCENTILES,
    approx_line_error_quantiles,
    approx_quote_coverage,
)
from tests.checks import (
    assert_same_rows,
    run_reference_sql_as_pandas,
    to_sorted_pandas,
    collect_sorted_tuples,
)
from tests.tables import make_quote, read_input_tables, write_input_tables


def test_coverage_sketches_are_within_five_percent(spark, twenty_teams):
    quotes_pdf = run_reference_sql_as_pandas("typed_quotes", twenty_teams).dropna(
        subset="player_key"
    )
    grouped_quotes = quotes_pdf.groupby(
        ["market", quotes_pdf.game_date.map(lambda day: day.replace(day=1))]
    )
    estimates = approx_quote_coverage(spark, twenty_teams).collect()
    assert len(estimates) == grouped_quotes.ngroups
    for row in estimates:
        group = grouped_quotes.get_group((row.market, row.month_start))
        player_count = group.player_key.nunique()
        player_day_count = group.groupby(["player_key", "game_date"]).ngroups
        assert abs(row.players - player_count) <= max(2, 0.05 * player_count)
        assert abs(row.player_days - player_day_count) <= max(
            2, 0.05 * player_day_count
        )


def test_coverage_includes_duplicates_in_row_count_but_not_distinct_counts(
    spark, tmp_path
):
    name_variants = [
        name.format(n) for n in range(30_000) for name in ("Name {}", " NAME {}.")
    ]
    input_dir = write_input_tables(
        tmp_path,
        prop_quotes=[
            make_quote(name, "2026-01-05", "1") for name in [*name_variants, None] * 2
        ],
    )
    (row,) = approx_quote_coverage(spark, input_dir).collect()
    assert row.row_count == 120_000
    assert abs(row.players - 30_000) <= 1_500 and abs(row.player_days - 30_000) <= 1_500


def test_percentile_rank_error_is_within_one_percent(spark, twenty_teams):
    quotes_pdf, results_pdf = (
        run_reference_sql_as_pandas(name, twenty_teams)
        for name in ("typed_quotes", "day_results")
    )
    settled_pdf = quotes_pdf.dropna(subset="line").merge(
        results_pdf, on=["market", "player_key", "game_date"]
    )
    grouped_errors = (settled_pdf.actual - settled_pdf.line).groupby(
        [settled_pdf.market, settled_pdf.season_start_year]
    )
    estimates = approx_line_error_quantiles(spark, twenty_teams).collect()
    assert len(estimates) == grouped_errors.ngroups
    for market, season, count, *values in estimates:
        errors = grouped_errors.get_group((market, season))
        assert count == len(errors)
        for percentile, value in zip(PERCENTILES, values, strict=True):
            assert (errors < value).sum() <= (percentile + 1) / 100 * count + 1
            assert (errors <= value).sum() >= (percentile - 1) / 100 * count - 1


def test_holdout_is_deterministic_twenty_percent_row_level_sample(
    spark, twenty_teams, tmp_path
):
    split_df = seeded_holdout_split(spark, twenty_teams)
    split_pdf = to_sorted_pandas(split_df, ["game_id", "player_id"])
    for subset in [
        split_pdf,
        *(season for _, season in split_pdf.groupby("season_start_year")),
    ]:
        assert (
            abs((subset.split == "test").sum() - len(subset) / 5)
            <= 2 * np.sqrt(len(subset)) + 1
        )
    for key in ("game_id", "player_id"):
        assert (split_pdf.groupby(key).split.nunique() == 2).mean() > 0.9

    games = read_input_tables(twenty_teams)["player_games"]
    reordered_dir = write_input_tables(
        tmp_path, player_games=pa.concat_tables([games[::-1], games[:500]])
    )
    assert_same_rows(seeded_holdout_split(spark, reordered_dir), split_df)
    assert collect_sorted_tuples(
        seeded_holdout_split(spark, twenty_teams, seed=7)
    ) != collect_sorted_tuples(split_df)
