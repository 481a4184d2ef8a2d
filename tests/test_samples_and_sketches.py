"""Compare sampled and approximate reports against their exact source tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tallyward import jobs
from tests.support.compare import rows_of, run_named_sql


def _group_by_key(rows: list[tuple], key_width: int) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[:key_width]].append(row[key_width:])
    return groups


@pytest.mark.parametrize(("owner", "key_width"), [("coder", 4), ("facility", 3)])
def test_review_samples_contain_up_to_ten_distinct_candidates_per_group(
    spark, data_dir, owner, key_width
):
    candidates = _group_by_key(
        rows_of(run_named_sql(f"{owner}_review_candidates", data_dir)), key_width
    )
    samples = _group_by_key(
        rows_of(getattr(jobs, f"{owner}_review_sample")(spark, data_dir)), key_width
    )
    assert samples.keys() == candidates.keys()
    for group, population in candidates.items():
        sample_size, sampled_rows = min(10, len(population)), {
            row[2:] for row in samples[group]
        }
        assert [row[:2] for row in samples[group]] == [
            (i + 1, len(population)) for i in range(sample_size)
        ]
        assert len(sampled_rows) == sample_size and sampled_rows <= set(population)


def test_approx_stay_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    cases = [
        case
        for case in rows_of(run_named_sql("apr_cases", data_dir), "drg", "soi", "los")
        if None not in case
    ]
    stays = _group_by_key(cases, 2)
    profiles = _group_by_key(rows_of(jobs.approx_stay_profile(spark, data_dir)), 2)
    assert profiles.keys() == stays.keys()
    for group, [(n, mean, min_days, max_days, *quartiles)] in profiles.items():
        days = np.ravel(stays[group])
        assert (n, mean, min_days, max_days) == (
            len(days),
            pytest.approx(days.mean()),
            days.min(),
            days.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in days
            assert (days < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (days <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_approx_code_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    suggestions = rows_of(
        run_named_sql("suggested_code_accounts", data_dir),
        "dx_px",
        "code",
        "hub",
        "visit_id",
        "coder_id",
    )
    rows_by_code = _group_by_key([row for row in suggestions if row[1] is not None], 2)
    reach_by_code = _group_by_key(rows_of(jobs.approx_code_reach(spark, data_dir)), 2)
    assert reach_by_code.keys() == rows_by_code.keys()
    for code, [(n_suggestions, n_visits, n_coders)] in reach_by_code.items():
        assert n_suggestions == len(rows_by_code[code])
        assert n_visits == pytest.approx(
            len({row[:2] for row in rows_by_code[code]}), rel=0.05, abs=1
        )
        assert n_coders == pytest.approx(
            len({row[2] for row in rows_by_code[code]}), rel=0.05, abs=1
        )
