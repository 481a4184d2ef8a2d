"""Tests for renaming the columns of a stored history."""

from __future__ import annotations

import pytest
from tallyward.storage.catalog import Catalog
from tallyward.storage.evolution import RenameError, TypeClashError
from tallyward.storage.history import History
from tests.support.compare import rows_of
from tests.support.tables import make_df


def test_rename_to_existing_column_coalesces_values(spark, tmp_path):
    history = History(spark, f"{tmp_path}/history")
    history.replace_quarters(
        make_df(spark, "qtr string, a.stay int, id string", [("2018.1", 1, "a")] * 2)
    )
    new_rows = [
        ("2018.2", None, 2.5, "b"),
        ("2018.2", 3, 3.0, "c"),
        ("2018.2", None, None, "d"),
    ]
    history.add_in_turn(
        make_df(spark, "qtr string, a.stay int, los double, id string", new_rows),
        ["2018.2"],
        "spring",
    )
    history.rename_columns({"A.Stay": "los", "id": "visit_id"})
    assert history.read().dtypes == [
        ("qtr", "string"),
        ("los", "double"),
        ("visit_id", "string"),
    ]
    assert rows_of(history.read(), "visit_id", "los") == [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 2.5),
        ("c", 3.0),
        ("d", None),
    ]
    assert history.last_tag() == "spring"


def test_lossy_or_invalid_rename_is_rejected_before_writing(spark, tmp_path):
    history = History(spark, f"{tmp_path}/history")
    schema = "qtr string, one int, two int, account bigint, share double, note string"
    history.replace_quarters(
        make_df(spark, schema, [("2018.1", 1, 2, 2**53 + 1, None, None)])
    )
    paths_before = set(tmp_path.rglob("*"))
    for renames, error, message in [
        (
            {"note": "remark", "one": "two"},
            RenameError,
            "'one' and 'two' differ in 1 of the rows",
        ),
        ({"account": "share"}, TypeClashError, "1 of its values would change"),
        ({"one": "note"}, TypeClashError, "both int and string"),
        ({"three": "four"}, RenameError, "no column 'three'"),
        ({"Qtr": "period"}, RenameError, "stored by"),
    ]:
        with pytest.raises(error, match=message):
            history.rename_columns(renames)
    assert set(tmp_path.rglob("*")) == paths_before


def test_catalog_table_reflects_rename_and_rejects_renaming_bucket_key(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path), "renaming", n_buckets=2)
    catalog.publish(
        "stays",
        make_df(spark, "id string, stay int, qtr string", [("a", 3, "2018.1")]),
        ["id"],
    )
    catalog.history("stays").rename_columns({"stay": "los"})
    assert rows_of(spark.sql("SELECT los FROM renaming.stays WHERE id = 'a'")) == [(3,)]
    with pytest.raises(RenameError, match="stored by"):
        catalog.history("stays").rename_columns({"id": "visit_id"})
