"""Tests for history schema evolution and legacy imports from untyped CSV."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tallyward.functions.periods import PeriodError
from tallyward.functions.printing import format_decimal
from tallyward.plans.legacy_import import import_history
from tallyward.storage.evolution import TypeClashError, evolve_schema
from tallyward.storage.history import History
from tests.support.compare import rows_of
from tests.support.tables import make_df


def list_paths(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def has_uniform_schema(directory: Path) -> bool:
    return (
        len(
            {
                tuple((field.name, field.type) for field in pq.read_schema(file))
                for file in directory.rglob("*.parquet")
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    ("stored", "delivered", "expected"),
    [
        ("a int, b string", "c date, A bigint", "a bigint, b string, c date"),
        (
            "a double, b bigint, c float",
            "a int, b smallint, c int",
            "a double, b bigint, c double",
        ),
        (
            "a decimal(5, 2), b date",
            "a decimal(6, 0), b void",
            "a decimal(8, 2), b date",
        ),
    ],
)
def test_evolve_schema_keeps_adds_and_widens_columns(
    spark, stored, delivered, expected
):
    assert evolve_schema(
        *map(StructType.fromDDL, (stored, delivered))
    ) == StructType.fromDDL(expected)


def test_merge_combines_matching_rows_without_data_loss(spark, tmp_path):
    path = tmp_path / "history"
    for schema, rows in [
        (
            "qtr string, id string, los bigint, payer string",
            [("2017.4", "a", 1, "x"), ("2018.1", None, 2, "y")],
        ),
        (
            "qtr string, id string, los int, a.day date",
            [("2018.1", None, n, date(2018, 1, n)) for n in (2, 3)],
        ),
        ("LOS double, id string, qtr string", [(4.5, "b", "2018.2")] * 2),
    ]:
        History(spark, str(path)).merge(make_df(spark, schema, rows))
        assert has_uniform_schema(path)
    stored_df = History(spark, str(path)).read()
    assert stored_df.columns == ["qtr", "id", "los", "payer", "a.day"]
    assert rows_of(stored_df) == [
        ("2017.4", "a", 1.0, "x", None),
        ("2018.1", None, 3.0, None, date(2018, 1, 3)),
        ("2018.1", None, 2.0, "y", date(2018, 1, 2)),
        ("2018.2", "b", 4.5, None, None),
    ]


def test_missing_column_is_retained_and_only_new_column_rewrites_old_partitions(
    spark, tmp_path
):
    history = History(spark, f"{tmp_path}/history")
    history.replace_quarters(make_df(spark, "qtr string, old int", [("2018.1", 1)] * 2))
    original_files = history.read().inputFiles()
    history.replace_quarters(make_df(spark, "qtr string", [("2018.2",)]))
    assert history.read_quarters(["2018.1"]).inputFiles() == original_files
    history.add_in_turn(
        make_df(spark, "qtr string, new int", [("2018.3", 3)]), ["2018.3"], "run"
    )
    assert rows_of(history.read()) == [
        *[("2018.1", 1, None)] * 2,
        ("2018.2", None, None),
        ("2018.3", None, 3),
    ]
    assert has_uniform_schema(tmp_path / "history")


@pytest.mark.parametrize(("kind", "value"), [("string", "x"), ("double", 0.5)])
def test_type_conflict_or_lossy_widening_is_rejected_before_writing(
    spark, tmp_path, kind, value
):
    history = History(spark, f"{tmp_path}/history")
    history.replace_quarters(
        make_df(spark, "qtr string, account bigint", [("2018.1", 2**53 + 1)])
    )
    paths_before = list_paths(tmp_path)
    with pytest.raises(TypeClashError, match=f"'account' is both bigint and {kind}"):
        history.merge(
            make_df(spark, f"qtr string, account {kind}", [("2018.2", value)])
        )
    assert list_paths(tmp_path) == paths_before


def test_format_decimal_is_compact_and_round_trips(spark):
    rng = Random(0)
    examples = [2.0, 0.5, -0.0, 1e-5, 1.25e7, 2e23, 1234567.125, 0.1 + 0.2, 1e300]
    values = [
        *examples,
        *[rng.uniform(-1, 1) * 10 ** rng.randint(-20, 20) for _ in range(500)],
    ]
    formatted = dict(
        make_df(spark, "x double", [(x,) for x in values])
        .select("x", format_decimal("x"))
        .collect()
    )
    assert [formatted[x] for x in examples] == [
        np.format_float_positional(x, trim="-") for x in examples
    ]
    assert all(
        float(text) == x and len(text) <= len(np.format_float_positional(x)) + 1
        for x, text in formatted.items()
    )


@pytest.mark.parametrize(
    ("content", "error", "reason"),
    [
        ("qtr,n\n2018.1,1\n2018.10,2\n", PeriodError, "quarters and months"),
    ],
)
def test_import_rejects_invalid_csv_without_writing(
    spark, tmp_path, content, error, reason
):
    (tmp_path / "old.csv").write_text(content)
    with pytest.raises(error, match=reason):
        import_history(spark, f"{tmp_path}/old.csv", "qtr", f"{tmp_path}/history")
    assert list_paths(tmp_path) == {tmp_path / "old.csv"}
