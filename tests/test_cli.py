"""Tests for the CLI and the job catalog."""

from __future__ import annotations

from pathlib import Path

import pytest

from hearthstat.catalog import jobs
from hearthstat.cli import build_parser


def test_cli_options_match_job_parameters():
    parser = build_parser()
    args = parser.parse_args(
        ["rental_export", "in", "--out-dir", "out", "--single-file"]
    )
    assert (args.data_dir, args.out_dir, args.single_file) == ("in", "out", True)
    with pytest.raises(SystemExit):
        parser.parse_args(["region_parse", "in", "--single-file"])


def test_every_job_has_docstring_and_readme_entry():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name, job in jobs().items():
        assert job.__doc__ and f"`{name}`" in readme, name
