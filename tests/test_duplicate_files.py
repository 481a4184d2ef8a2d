from __future__ import annotations

from tallyward.reports.quality import duplicate_files
from tests.support.compare import rows_of
from tests.support.tables import make_extracts


def test_duplicate_detection_ignores_row_order_but_not_repeated_rows_or_shifted_values(
    spark,
):
    row_a = {"coder": "a"}
    row_b = {"coder": "b", "total_visits": 1}
    shifted = {"hac_status": "a"}
    uppercased = {"coder": "A"}
    files = [
        [row_a, row_b],
        [row_b, row_a],
        [row_a, row_a, row_b],
        [row_a, row_b, row_b],
        [shifted, row_b],
        [uppercased, row_b],
    ]
    sheets = [["a", None], ["a", None], [None, "a"], ["a", ""]]
    extracts = make_extracts(
        spark,
        hac_extract=[
            {**row, "hub": hub} for hub, rows in enumerate(files) for row in rows
        ],
        entry_sheets=[
            {"hub": hub, "qtr": f"2018.{14 - hub}", "cells": cells}
            for hub, cells in enumerate(sheets, 10)
        ],
    )
    duplicates_df = duplicate_files(extracts).filter("n_twins > 0")
    assert rows_of(duplicates_df, "hub", "n_lines", "first_hub") == [
        (0, 2, 0),
        (1, 2, 0),
        (10, 1, 11),
        (11, 1, 11),
    ]
