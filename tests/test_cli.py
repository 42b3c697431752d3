"""Test the command-line interface."""

import pytest

from courtline import cli
from courtline.catalog import discover_jobs


def parse(line: str) -> dict:
    return vars(cli.build_parser().parse_args(line.split()))


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


@pytest.mark.parametrize(
    "line", ["line_movement in --days 2026-03-01", "train_market in --market all"]
)
def test_rejects_unsupported_options(line):
    with pytest.raises(SystemExit):
        parse(line)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda line: cli.main(line.split())
