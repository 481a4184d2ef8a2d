"""Validate distributed operators against single-node reference implementations."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, stddev_samp

from tallyward.operators.fill import forward_fill
from tallyward.operators.group_stats import with_group_stats, with_quarter_stats
from tallyward.operators.joins import null_safe_join
from tallyward.operators.profile import profile_tables
from tallyward.operators.ranking import (
    compute_exact_percentiles,
    sample_per_group,
    top_n_with_ties,
    with_ascending_rank,
)
from tallyward.operators.reshape import explode_levels, union_all
from tests.support.compare import assert_tables_equal, rows_of
from tests.support.tables import make_df


@pytest.mark.parametrize("block_bits", [0, 3, 16])
def test_forward_fill_propagates_across_blocks_but_not_files(spark, block_bits):
    rng, rows, expected = Random(1), [], []
    for qtr, hub in [("2018.1", 1), ("2018.1", 2), ("2018.2", 1)]:
        filled_values = [None, None]
        for line_no in sorted(rng.sample(range(-20, 400), 150)):
            raw_values = [
                f"from {line_no}" if rng.random() < probability else None
                for probability in (0.03, 0.3)
            ]
            filled_values = [new or old for new, old in zip(raw_values, filled_values)]
            rows.append((qtr, hub, line_no, *raw_values))
            expected.append((qtr, hub, line_no, *filled_values))
    rng.shuffle(rows)
    df = make_df(
        spark, "qtr string, hub bigint, line_no bigint, a string, b string", rows
    )
    assert rows_of(forward_fill(df, ["a", "b"], block_bits=block_bits)) == expected


def test_group_stats_match_window_aggregates(spark):
    rng = Random(2)
    codes = ["hot"] * 300 + [None] * 100 + [f"c{i % 90}" for i in range(200)]
    rows = [
        (i % 3, i * 700, code, rng.choice([None, 1, 5, 9]))
        for i, code in enumerate(codes)
    ]
    df = make_df(spark, "hub bigint, line_no bigint, code string, n bigint", rows)
    stats = {"n": F.sum("n"), "lines": count("*"), "spread": stddev_samp("n")}
    expected_df = df.withColumns(
        {name: stat.over(Window.partitionBy("code")) for name, stat in stats.items()}
    )
    assert_tables_equal(with_group_stats(df, ["code"], stats), expected_df)


def test_quarter_stats_reject_broadcast_of_high_cardinality_groups(spark):
    with pytest.raises(ValueError, match="few enough to broadcast"):
        with_quarter_stats(spark.range(1), {"n": count("*")}, ["qtr", "coder_id"])


@pytest.fixture(scope="module")
def values() -> dict[str | None, list[float]]:
    rng = Random(3)
    return {
        "rates": [round(rng.random(), 2) for _ in range(300)],
        "close": [0.5 + rng.randrange(40) * 1e-13 for _ in range(61)],
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-9, 18) for _ in range(100)
        ],
        "tied": [7.0] * 31,
        None: [4.0],
    }


@pytest.fixture(scope="module")
def valued_rows(spark, values):
    return make_df(
        spark,
        "kind string, x double",
        [(kind, x) for kind, xs in values.items() for x in [*xs, None]],
    )


def test_ascending_rank_is_one_plus_count_of_smaller_values(values, valued_rows):
    ranked = rows_of(with_ascending_rank(valued_rows, ["kind"], "x", "rank"))
    assert len(ranked) == valued_rows.count()
    for kind, x, rank in ranked:
        assert rank == (
            None if x is None else 1 + sum(other < x for other in values[kind])
        )


def test_percentiles_interpolate_like_numpy(values, valued_rows):
    percentiles = {f"p{percent}": percent for percent in (0, 10, 25, 50, 99, 100)}
    actual = {
        kind: quantiles
        for kind, *quantiles in compute_exact_percentiles(
            valued_rows, ["kind"], "x", percentiles
        ).collect()
    }
    assert actual == {
        kind: pytest.approx(np.percentile(xs, [*percentiles.values()]), 1e-13)
        for kind, xs in values.items()
    }


def test_top_n_includes_all_ties(values, valued_rows):
    ranked = [
        (kind, x, 1 + sum(other > x for other in xs))
        for kind, xs in values.items()
        for x in xs
    ]
    assert Counter(rows_of(top_n_with_ties(valued_rows, ["kind"], "x", 5))) == Counter(
        row for row in ranked if row[2] <= 5
    )


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000).select(
        (col("id") % 1000).alias("team"), floor(col("id") / 1000).alias("member")
    )
    sample = rows_of(sample_per_group(df, ["team"], ["member"], 5, seed=1))
    assert sample == rows_of(
        sample_per_group(df.repartition(7), ["team"], ["member"], 5, seed=1)
    )
    assert sample != rows_of(sample_per_group(df, ["team"], ["member"], 5, seed=2))
    # Each of the 20 members has an expected count of 250, with a standard deviation of about 14.
    sample_counts = Counter(member for _, member, _, _ in sample)
    assert all(190 < sample_counts[member] < 310 for member in range(20))


def test_null_safe_join_matches_null_keys_on_shared_columns(spark):
    left_df = make_df(spark, "key string, n int", [("a", 1), (None, 2), ("", 3)])
    right_df = make_df(spark, "key string, fact string", [("a", "x"), (None, "y")])
    assert rows_of(null_safe_join(left_df, right_df), "n", "fact") == [
        (1, "x"),
        (2, "y"),
        (3, None),
    ]
    assert rows_of(null_safe_join(left_df, right_df, how="anti")) == [("", 3)]
    with pytest.raises(ValueError, match="no key"):
        null_safe_join(left_df, right_df.drop("key"))


def test_union_fills_missing_columns_and_explode_levels_keeps_nulls(spark):
    df = union_all(
        [
            make_df(spark, "hub int", [(1,)]),
            make_df(spark, "region string, hub int", [("Hills", 2)]),
        ]
    )
    levels_df = explode_levels(df, {"hub": "hub", "region": "region"}).select(
        "level", "level_value"
    )
    assert rows_of(levels_df) == [
        ("hub", "1"),
        ("hub", "2"),
        ("region", None),
        ("region", "Hills"),
    ]


def test_profile_distinguishes_numeric_and_string_columns(spark):
    df = make_df(
        spark,
        "qtr string, n.of int, name string",
        [("q", 1, ""), ("q", 3, "é😀"), ("q", None, "é😀")],
    )
    assert rows_of(profile_tables({"t": df}, ["qtr"]).drop("table_name", "qtr")) == [
        ("n.of", 1, 2, 2.0, 2**0.5, 1.0, 1.5, 2.0, 2.5, 3.0, None, None, None, None),
        ("name", 0, 3, None, None, None, None, None, None, None, 0, 2, 1, 2),
    ]
