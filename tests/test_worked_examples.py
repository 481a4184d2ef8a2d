"""Check non-obvious business rules against hand-calculated results on small synthetic inputs."""

from __future__ import annotations

import pytest

from tallyward.reports import entry, precision, quality, visits
from tests.support.compare import rows_of
from tests.support.tables import make_extracts

CODER_JO = "Doe, Jo (jo)"


def test_lead_facility_uses_largest_single_row_not_largest_total(spark):
    coded_counts = [("North", 30), ("North", 30), ("South", 40), ("---", 100)]
    extracts = make_extracts(
        spark,
        precision_extract=[
            {"coder": CODER_JO, "facility": f, "all_coded": n} for f, n in coded_counts
        ],
    )
    assert rows_of(precision.coder_lead_facility(extracts)) == [
        ("2018.1", "jo", "South", 0.4, "0", "0", "0")
    ]


@pytest.mark.parametrize(
    "periods", [("2017.4", "2018.1", "2018.3"), ("2017.12", "2018.01", "2018.03")]
)
def test_missing_period_ends_low_precision_streak(spark, periods):
    rows = [
        {"qtr": qtr, "coder": CODER_JO, "all_suggested": 200, "accepted": 110}
        for qtr in periods
    ]
    streaks_df = precision.persistent_low_precision(
        make_extracts(spark, precision_extract=rows)
    )
    assert rows_of(streaks_df) == [("jo", "Ip", "Dx", *periods[:2], 2, 400, 220, 0.55)]


def test_row_exactly_at_trim_percentile_is_excluded(spark):
    extracts = make_extracts(
        spark,
        precision_extract=[
            {"coder": CODER_JO, "all_suggested": n} for n in range(1, 32)
        ],
    )
    assert rows_of(precision.coder_goal_distance(extracts), "line_no") == [
        (n,) for n in range(5, 32)
    ]


def test_visit_facility_uses_longest_prefix_match_within_hub(spark):
    rules = [
        ("Short", 1, "visit_id", ["1"]),
        ("Long", 1, "ptype", ["SO"]),
        ("Elsewhere", 2, "visit_id", ["2345"]),
    ]
    extracts = make_extracts(
        spark,
        visit_listing=[
            {"visit_id": "1234"},
            {"visit_id": "1234", "pt_type": "I/SOUTH"},
            {"visit_id": "2345"},
        ],
        facilities=[
            dict(zip(("facility", "hub", "id_field", "id_prefixes"), rule))
            for rule in rules
        ],
    )
    actual = rows_of(visits.visit_facility(extracts), "line_no", "facility", "fac")
    assert actual == [(1, "Short", None), (2, "Long", None), (3, None, "234")]
