from datetime import datetime

import pytest

from shelfrank import cli
from shelfrank.sources.tables import read_table


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_lists_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert capsys.readouterr().out.count("--") >= 2


def test_parser_converts_types_and_requires_paths():
    args = cli.build_parser().parse_args(
        ["summarise-metrics", "--logs", "here", "--as-of", "2025-05-01T12:00"]
    )
    assert (args.logs, args.days, args.as_of) == (
        "here",
        None,
        datetime(2025, 5, 1, 12),
    )
    with pytest.raises(SystemExit, match="2"):
        cli.main(["build-features", "--raw", "here"])


def test_batch_job_prints_result(spark, odd_dir, capsys):
    cli.main(["validate", "--raw", odd_dir])
    assert "unknown_parent" in capsys.readouterr().out


def test_streaming_job_processes_available_data_and_terminates(
    spark, odd_dir, tmp_path
):
    cli.main(["ingest-events", "--source", odd_dir, "--target", str(tmp_path)])
    assert (tmp_path / "events" / "event_date=2024-02-29").is_dir()
    assert read_table(spark, str(tmp_path), "rejected_events").count() > 0
