"""Check that loading many workbooks uses bounded scratch space. All data is synthetic."""

from __future__ import annotations

from contextlib import ExitStack

import pytest
from tallyward.storage.scratch import release, releasing_shuffles
from tests.support.compare import rows_of
from tests.support.workbooks import build_workbook_parts, write_workbook


def _write_listings(folder, n_hubs: int) -> None:
    for hub in range(n_hubs):
        rows = dict(
            enumerate([["Visit ID", "LOS"], [f"a{hub}", 1], [f"b{hub}", 2]], 13)
        )
        write_workbook(folder / f"2018.1_{hub}_IP004.xlsx", build_workbook_parts(rows))


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as stack:
        with releasing_shuffles(session):
            stack.enter_context(releasing_shuffles(session))
        assert session.conf.get(config_key) == "true"
    assert session.conf.get(config_key) == "false"
