"""The command-line entry point runs a named job and writes its result."""

from __future__ import annotations

import tempfile

import pytest

from lumenfold.__main__ import main


def test_cli_writes_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/r"
    main(["leaderboards.common_birthdays", sf0001, "--out", out])
    assert spark.read.parquet(out).columns == ["birthday", "players", "rank"]


def test_cli_rejects_unknown_jobs(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["leaderboards._t", sf0001])
    with pytest.raises(SystemExit):
        main(["common_birthdays", sf0001])
