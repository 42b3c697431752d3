import pytest

from courtline.llm import __main__ as command_line


@pytest.mark.parametrize(
    ("job", "rows"), [("document_fingerprints", 200), ("formatted_chats", 20)]
)
def test_job_writes_parquet_output(spark, two_teams, tmp_path, monkeypatch, job, rows):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main([job, two_teams, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows
