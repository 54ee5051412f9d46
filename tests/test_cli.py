"""The command-line runner."""

from __future__ import annotations

import pytest

from flowmart.__main__ import JOBS, main
from flowmart.workspace import fresh_folder


def test_runs_a_job_and_writes_its_result(spark, sf0001):
    out = fresh_folder(spark, "test-cli")
    main(["recent_closed_sessions", sf0001, out])
    assert 0 < spark.read.parquet(out).count() <= 1000


def test_rejects_an_unknown_job():
    assert "session_mart" in JOBS
    with pytest.raises(SystemExit):
        main(["no_such_job", "in", "out"])
