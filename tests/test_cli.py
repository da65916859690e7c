"""Test the command-line interface."""

import pytest

from playmart.cli import build_parser, main
from playmart.registry import get_all_jobs


def test_every_job_is_listed_in_help_and_has_a_docstring():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in get_all_jobs().items()
    )


def test_cli_prints_or_saves_result(spark, odd_dir, tmp_path, capsys):
    main(["preview_catalog", odd_dir, "--rows", "2"])
    assert "row_no" in capsys.readouterr().out
    main(
        ["preview_catalog", odd_dir, "--rows", "2", "--save", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
