"""End-to-end CLI tests, from file ingestion to report publishing."""

from __future__ import annotations

import json

import pytest

from meterlake.cli import main
from meterlake.sources.intake_logs import read_receipts
from tests.rows import values, write_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args: object, lake: str = "lake") -> str:
        main(["--lake", str(tmp_path / lake), *map(str, args)], spark)
        return capsys.readouterr().out

    return run_command


def test_restore_fails_when_table_is_not_empty(run, awkward_folder, capsys):
    run("restore", awkward_folder, "--tables", "control_ejecucion")
    with pytest.raises(SystemExit):
        run("restore", awkward_folder, "--tables", "control_ejecucion")
    assert "control_ejecucion is not empty" in capsys.readouterr().err
