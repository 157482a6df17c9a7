"""Tests for the command-line interface."""

from datetime import datetime

from shelfspark import cli


def test_cli_options_match_job_parameters():
    parse = cli.build_parser().parse_args
    assert parse(
        ["catalog_as_of", "data", "--moment", "2026-06-03T12:00"]
    ).moment == datetime(2026, 6, 3, 12)
    assert parse(["daily_catalog_run", "data", "--no-replay"]).replay is False
    options = parse(
        [
            "extract_search_records",
            "data",
            "--out-dir",
            "out",
            "--subjects",
            "sea",
            "war",
            "--limit",
            "3",
        ]
    )
    assert (options.out_dir, options.subjects, options.limit) == (
        "out",
        ["sea", "war"],
        3,
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_prints_or_saves_job_result(spark, tiny_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["price_histogram", tiny_dir, "--bins", "4"])
    assert "bin_start" in capsys.readouterr().out
    cli.main(
        ["price_histogram", tiny_dir, "--bins", "4", "--save", str(tmp_path / "bins")]
    )
    assert spark.read.parquet(str(tmp_path / "bins")).count() == 4
