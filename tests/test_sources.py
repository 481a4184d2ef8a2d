"""Tests for loading report files, typed CSV and lookup tables. All data, including corrupt files, is synthetic."""

from __future__ import annotations
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from tallyward.sources.extracts import Extracts, read_table
from tests.support.compare import assert_tables_equal, rows_of
from tests.support.tables import make_arrow_table, make_df

_EDGE_CASE_FRAGMENTS = [
    "a",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    " ",
    "\t",
    "\\",
    '\\"',
    "#",
    "é😀",
    "\x00",
    " ",
    "﻿",
    "007",
]


def _generate_edge_case_cells(
    seed: int, n_rows: int, n_columns: int
) -> list[list[str]]:
    rng = Random(seed)
    return [
        [
            "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(5)))
            for _ in range(n_columns)
        ]
        for _ in range(n_rows)
    ]


@pytest.fixture
def files(tmp_path):
    folder = tmp_path / "report files"
    folder.mkdir()
    return folder


def test_extra_columns_are_ignored(spark, tmp_path):
    make_df(spark, "extra int, code string", [(1, "A01")]).write.parquet(
        str(tmp_path / "code_book.parquet")
    )
    code_book_df = Extracts.in_folder(spark, str(tmp_path))["code_book"]
    assert_tables_equal(code_book_df, make_arrow_table("code_book", [{"code": "A01"}]))
