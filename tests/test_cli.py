"""Tests for the command-line interface."""

import pytest

from promptmill import cli
from promptmill.sources.stored import StoredTable
from tests.support.helpers import assert_rows_equal, make_recording_model, collect_rows

JOBS = cli.find_jobs()


def run(spark, *argv: str):
    args = cli.parse_arguments(["run", *argv], JOBS)
    return cli.run_job(spark, JOBS[args.job], args)


def test_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(JOBS)
    assert all(description.endswith(".") for _, description in entries)


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, tmp_path):
    result_df = run(
        spark,
        "sample_reviews",
        awkward_dir,
        "--option",
        "n=3",
        "--output-dir",
        str(tmp_path),
    )
    assert result_df.count() == 3
    assert_rows_equal(
        StoredTable(spark, f"{tmp_path}/result").read(), collect_rows(result_df)
    )


def test_configured_service_overrides_dry_run_model(spark, awkward_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.promptmill.chat.url", "https://models.invalid/v1")
    monkeypatch.setattr(
        cli,
        "configured_chat_model",
        lambda _spark: make_recording_model(spark, lambda _prompt: "Acme")[0],
    )
    assert_rows_equal(
        run(session, "company_name_suggestions", awkward_dir)
        .select("company_name")
        .distinct(),
        [("Acme",)],
    )


@pytest.mark.parametrize(
    "argv",
    [["nope", "d"], ["sample_reviews", "d", "--option", "size=3"], ["limit_reviews"]],
)
def test_rejects_invalid_arguments_before_spark_starts(argv):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["run", *argv], JOBS)
