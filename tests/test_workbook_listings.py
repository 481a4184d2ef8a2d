from __future__ import annotations

from datetime import date

import pytest

from tallyward.cli import main
from tallyward.functions.cells import number
from tallyward.plans.workbook_listings import as_visit_listing, load_workbook_listings
from tallyward.reports.visits.listing import visit_lines
from tallyward.sources.extracts import Extracts
from tallyward.storage.table import StoredTable
from tests.support.compare import rows_of
from tests.support.workbooks import RawCell, build_workbook_parts, write_workbook


@pytest.fixture
def files(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


def load(spark, input_dir, **options):
    return load_workbook_listings(
        spark, str(input_dir), str(input_dir.parent / "workbook_lines"), **options
    )


def build_listing_parts(*visit_ids: str, inline: bool = False) -> dict[str, str]:
    return build_workbook_parts(
        {
            13: ["Visit ID"],
            **{row_no: [visit_id] for row_no, visit_id in enumerate(visit_ids, 14)},
        },
        inline,
    )


def test_cells_are_mapped_by_header_and_cast_to_column_types(spark, files):
    # The patient data is synthetic.
    padding = [None] * 18
    sheet = {
        1: ["Coder", "a preamble"],
        13: [
            "Local Note",
            "Visit ID",
            "Name",
            "MRN",
            "Disch Date",
            "LOS",
            "Coder",
            "Wgt",
            *padding,
            "Wgt",
        ],
        14: [
            "x",
            "007",
            "Doe, Jane",
            "123",
            42650.75,
            3,
            " Zoë <&> (1) ",
            " 1.50 ",
            *padding,
            0.25,
        ],
        15: [
            None,
            RawCell("><v>3.10033E+11</v>"),
            None,
            None,
            "---",
            "4",
            " ",
            "N/A",
            *padding,
            "$1,200.50",
        ],
        17: [
            None,
            1.5,
            None,
            None,
            59,
            2.5,
            RawCell('t="inlineStr"><is><r><t>Ann </t></r><r><t>Lee</t></r></is>'),
        ],
        18: [None, None, "Doe, Jane", None, 60],
        19: ["", RawCell('s="1">')],
        20: [
            None,
            RawCell('t="str"><f>A1</f><v>null</v>'),
            None,
            None,
            61,
            None,
            "two\nlines",
        ],
    }
    write_workbook(files / "2017.1_1_IP004.xlsx", build_workbook_parts(sheet))
    write_workbook(
        files / "2017.1_2_IP004.xlsx", build_workbook_parts(sheet, inline=True)
    )
    lines_df, load_errors = load(spark, files)
    expected = [
        (1, "007", date(2016, 10, 7), 3, " Zoë <&> (1) ", 1.5, 0.25, None),
        (2, "310033000000", None, 4, " ", None, None, None),
        (4, "1.5", date(1900, 2, 28), None, "Ann Lee", None, None, None),
        (5, None, None, None, None, None, None, None),
        (7, "null", date(1900, 3, 1), None, "two\nlines", None, None, None),
    ]
    columns = (
        "qtr hub row_no visit_id disch_date los coder sec_wgt pri_wgt prin_proc".split()
    )
    assert rows_of(lines_df, *columns) == [
        ("2017.1", hub, *row) for hub in (1, 2) for row in expected
    ]
    assert not load_errors and not {"mrn", "patient_name"} & set(lines_df.columns)

    listing_df = as_visit_listing(lines_df.filter("hub = 1"))
    assert rows_of(
        listing_df.filter("line_no = 14").select(number("sec_wgt").alias("weight"))
    ) == [(1.5,)]
    visits_df = visit_lines(Extracts.of(visit_listing=listing_df))
    assert rows_of(visits_df, "visit_id") == [
        ("007",),
        ("1.5",),
        ("310033000000",),
        ("null",),
    ]


def test_shared_strings_resolve_to_correct_rows_across_blocks(spark, files):
    visit_ids = [f"é{i * 7 % 300}" for i in range(1000)]
    write_workbook(files / "2017.1_1_IP004.xlsx", build_listing_parts(*visit_ids))
    assert rows_of(
        load(spark, files, block_bytes=301).lines, "row_no", "visit_id"
    ) == list(enumerate(visit_ids, 1))


def test_unreadable_files_are_reported_and_valid_files_load(spark, files, caplog):
    # The workbooks are corrupted on purpose.
    valid_parts = build_listing_parts(*"abcdef")
    sheet_path = "xl/worksheets/sheet2.xml"
    corruptions = {
        2: (sheet_path, "</sheetData></worksheet>", ""),
        3: (sheet_path, "<v>6</v>", "<v>6</x>"),
        4: (sheet_path, "<v>6</v>", "<v>60</v>"),
        5: (sheet_path, 'r="A19"', 'r="19A"'),
        6: (sheet_path, '13"', '12"'),
        7: (sheet_path, "<v>6</v>", "<v>6</v><row/>"),
    }
    for hub, (part, old, new) in corruptions.items():
        write_workbook(
            files / f"2017.1_{hub}_IP004.xlsx",
            {**valid_parts, part: valid_parts[part].replace(old, new)},
        )
    for name in (
        "2017.1_1_IP004.xlsx",
        "copy of it_IP004.xlsx",
        "~$2017.1_1_IP004.xlsx",
    ):
        write_workbook(files / name, valid_parts)
    (files / "2017.1_8_IP004.xlsx").write_bytes(
        (files / "2017.1_1_IP004.xlsx").read_bytes()[:-40]
    )
    (files / "2017.1_9_IP004.xlsx").touch()

    lines_df, load_errors = load(spark, files, block_bytes=100)
    assert rows_of(lines_df, "hub", "visit_id") == [
        (1, visit_id) for visit_id in "abcdef"
    ]
    assert load_errors.pop("2017.1_9_IP004.xlsx")
    assert load_errors == {
        "2017.1_2_IP004.xlsx": "its sheet breaks off",
        "2017.1_3_IP004.xlsx": "its XML is malformed",
        "2017.1_4_IP004.xlsx": "a shared string is missing",
        "2017.1_5_IP004.xlsx": "a cell's address is garbled",
        "2017.1_6_IP004.xlsx": "row 13 has no known heading",
        "2017.1_7_IP004.xlsx": "its XML is malformed",
        "2017.1_8_IP004.xlsx": "File is not a zip file",
        "copy of it_IP004.xlsx": "not named {qtr}_{hub}_IP004.xlsx",
    }
    assert all(file in caplog.text for file in load_errors)


def test_reload_overwrites_data_only_for_readable_workbooks(spark, files, capsys):
    for hub in (1, 2, 3, 4):
        write_workbook(files / f"2017.1_{hub}_IP004.xlsx", build_listing_parts("old"))
    load(spark, files)
    reload_dir = files.parent / "again"
    reload_dir.mkdir()
    write_workbook(reload_dir / "2017.1_1_IP004.xlsx", build_listing_parts("new"))
    write_workbook(reload_dir / "2017.1_2_IP004.xlsx", build_listing_parts())
    (reload_dir / "2017.1_3_IP004.xlsx").write_text("not a workbook")
    assert main(["workbooks", str(reload_dir), "--output", str(files.parent)]) == 1
    assert "2017.1_3_IP004.xlsx" in capsys.readouterr().err
    stored_df = StoredTable(spark, str(files.parent / "workbook_lines")).read()
    assert rows_of(stored_df, "hub", "visit_id") == [(1, "new"), (3, "old"), (4, "old")]


def test_empty_directory_returns_empty_table(spark, files):
    lines_df, load_errors = load(spark, files)
    assert lines_df.count() == 0 and not load_errors
