"""Tests for column expressions, with one hand-picked input per rule."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tallyward.functions import cells, measures, periods
from tests.support.tables import make_df


def test_replace_first_treats_search_and_replacement_as_literals(spark):
    df = make_df(spark, "cell string", [("a.b.c",), ("abc",), ("",)])
    replaced_df = df.select("cell", cells.replace_first("cell", ".", r"$1\n"))
    assert dict(replaced_df.collect()) == {"a.b.c": r"a$1\nb.c", "abc": "abc", "": ""}


def test_rounded_percent_rounds_exact_fraction_half_away_from_zero(spark):
    expected = {
        (201, 20_000): 1.01,
        (-201, 20_000): -1.01,
        (1, 3): 33.33,
        (2, -3): -66.67,
    }
    expected |= {
        (201 * 10**14 - 1, 20_000 * 10**14): 1.0,
        (10**18, 1): 1e20,
        (5, 0): None,
        (None, 1): None,
    }
    counts_df = make_df(spark, "part bigint, whole bigint", list(expected))
    rows = counts_df.withColumn(
        "percent", measures.rounded_percent("part", "whole")
    ).collect()
    assert {
        (numerator, denominator): percent for numerator, denominator, percent in rows
    } == expected


def test_aggregates_return_null_for_incomplete_or_degenerate_input(spark):
    rows = [
        ("plain", 1.0, 2.0),
        ("plain", 3.0, 0.0),
        ("gap", 1.0, 0.0),
        ("gap", None, 0.0),
    ]
    rows += [("flat", 0.1, weight) for weight in (1.0, 2.0, 5.0)]
    agg_exprs = [
        measures.strict_mean("x"),
        measures.weighted_mean("x", "w"),
        measures.correlation("x", "w"),
    ]
    groups = (
        make_df(spark, "kind string, x double, w double", rows)
        .groupBy("kind")
        .agg(*agg_exprs)
        .collect()
    )
    assert {kind: values for kind, *values in groups} == {
        "plain": [2.0, 1.0, -1.0],
        "gap": [None, None, None],
        "flat": [pytest.approx(0.1), pytest.approx(0.1), None],
    }


@pytest.mark.parametrize(
    "keys",
    [("2017.3", "2017.4", "2018.1"), ("2018.10", "2018.11", "2018.12", "2019.01")],
)
def test_consecutive_periods_have_consecutive_indexes(spark, keys):
    df = make_df(spark, "qtr string", [(key,) for key in keys])
    index_by_period = dict(df.select("qtr", periods.period_index("qtr")).collect())
    assert [index_by_period[key] - index_by_period[keys[0]] for key in keys] == list(
        range(len(keys))
    )
    assert tuple(df.agg(*periods.period_bounds()).first()) == (keys[0], keys[-1])


def test_periods_after_uses_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        datetime(2018, 6, 30, 23, 59, 59, tzinfo=timezone.utc),
        datetime(2018, 7, 1, tzinfo=timezone.utc),
    ]
    df = make_df(
        session,
        "qtr string, at timestamp",
        [(key, ts) for key in ("2018.1", "2018.05") for ts in timestamps],
    )
    assert [
        row[0] for row in df.select(periods.periods_after("qtr", "at")).collect()
    ] == [1, 2, 1, 2]


@pytest.mark.parametrize(
    "keys",
    [["2018.5"], ["2018.13"], ["18.1"], ["2018.1 "], [""], ["2018.1", "2018.10"]],
)
def test_malformed_or_mixed_periods_are_rejected(keys):
    with pytest.raises(periods.PeriodError):
        periods.validate_periods(*keys)
