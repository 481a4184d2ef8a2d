from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from tallyward import jobs
from tests.support.compare import assert_tables_equal, rows_of, run_named_sql

SCHEMA = "team string, kind string, unit int, x double, y double"
_RANDOM = Random(0)
TEAMS = {
    "many": [(x := _RANDOM.random(), 1000 + x + _RANDOM.random()) for _ in range(60)],
    "gaps": [(0.1, 0.0), (0.3, 2.0), (0.3, 5.0), (None, 1.0), (9.0, None)],
    "level": [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0)],
    "single": [(1.0, 2.0)],
    "nobody": [(None, None)],
}


def test_confidence_intervals_contain_reference_estimates(spark, data_dir):
    intervals = jobs.query_rate_intervals(spark, data_dir).toArrow()
    assert_tables_equal(
        intervals.drop_columns(["ci_low", "ci_high"]),
        run_named_sql("query_rate_estimates", data_dir),
    )
    for n_coders, estimate, ci_low, ci_high in rows_of(
        intervals, "n_coders", "estimate", "ci_low", "ci_high"
    ):
        assert (
            (ci_low is None) == (ci_high is None) == (estimate is None or n_coders < 2)
        )
        assert ci_low is None or ci_low - 1e-9 <= estimate <= ci_high + 1e-9
