"""Generate small extracts in which almost every value is an edge case.

All names, IDs and malformed text are synthetic. Rows are stored out of order, and line numbers
have gaps wide enough to put a header row and its detail rows into different blocks.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from random import Random

from tallyward.sources.schemas import REPORTS_BY_TABLE

# One calendar quarter is absent, and the last one lacks some files.
QUARTERS = ("2017.4", "2018.1", "2018.2", "2018.4")
HUBS = (1, 2, 5)

VALID_PEOPLE = (
    "Doe, Jo (ab12)",
    "DOE, JO (ab12)",
    "Roe, Al (cd34)",
    "Poe, Vi (ef56)",
    "Desk, Shared (pool01)",
)
PEOPLE = VALID_PEOPLE * 6 + (
    *(
        None,
        "",
        "No Id",
        "Grand Totals",
        "grand totals",
        "---",
        "Doe, Jo (AB12)",
        "Empty ()",
        "Zero (0)",
    ),
    *("Back )x7( y", "Lee (Sam) (ls3)", "Open (q9", "Pad ( p1 )", "Ünal (ü1)"),
    *('Say "hi", you (q"1)', "Two\nRows (a\r\nb)"),
)
LISTED_FACILITIES = (
    "North",
    "South",
    "East, Old (Wing)",
    "Ｚeta",
    "😀 Kids",
    "0",
    "north ",
    "Far",
)
FACILITIES = LISTED_FACILITIES[:5] * 3 + (
    None,
    "",
    "0",
    "north ",
    "NORTH",
    "Total",
    "a---b---c",
)
CODES = ("A01.1", "B02", "C03", "D04", "E05", "0AB12", "99213")
CODE_LABELS = tuple(f"Dx: {code}-Some-text: more" for code in CODES[:5]) * 3 + (
    *(
        "ICD Px: 0AB12-Insert",
        "HCPCS Px: 99213-Visit",
        "ICD Px: A01.1-Shared",
        "Admit Dx: B02-x",
        "admit dx: B02-x",
    ),
    *(
        "Dx:  A01.1-Two spaces",
        "Dx:A01.1 -Late space",
        "Dx A01.1-No colon",
        "Dx:",
        "Dx: C03: x-y",
        "Dx: Z99-Unlisted",
    ),
    *(
        "ICD Px ICD Px HCPCS Px: 1 2 3",
        "Admit Dx",
        "Admit Dx : B02",
        ": E05",
        "",
        "---",
        "Dx: É\n1-é",
    ),
)
NUMBERS = ("0.75", "1.5", "2", "3.25", "4", "6.5") * 8 + (
    *(
        None,
        None,
        None,
        " 2.5 ",
        "-1.5",
        "0",
        "007",
        "",
        "---",
        "N/A",
        "$1,200.50",
        "12%",
    ),
    *("1.", ".5", "+1", "1e2", "1d", "NaN", "Infinity", "2\n", "\t2", "٣", "1 2"),
)
COUNTS = (None, 0, 0, 1, 8, 24, 25, 40, 55, 99, 100, 101, 110, 160, 200, 200, 800, -3)
PERCENTS = (None, 0.0, 12.5, 55.0, 55.01, 75.0, 80.0, 80.0, 100.0)
GROUPERS = ("APR v35",) * 8 + (
    "MS v36",
    "Medicare",
    "Tricare",
    "pediatric",
    "ECMO",
    "apr",
    "Other",
    "0",
    "",
    "TRİ",
)
DRG_LABELS = tuple(
    f"{drg}-Title ({grouper})"
    for drg in ("001", "2", " 3 ", "4", "77")
    for grouper in GROUPERS
) + (
    *(None,) * 8,
    *(
        "",
        "2",
        "2-No grouper",
        "3(APR)",
        "3)MS",
        "x-Title (APR)",
        "-4-Title (MS)",
        "1234567890-Long (APR)",
    ),
    *("1-Title (with note) (APR v35)", "2-Title (APR", "1\n-Title (APR\nv35)"),
)
SOI_ROM = tuple(f"{soi}/{rom}" for soi in range(1, 5) for rom in range(1, 5)) * 3 + (
    *(
        None,
        "",
        "2",
        "2/",
        "/3",
        " 3 / 1 ",
        "5/1",
        "0/0",
        "1/2/3",
        "x/1",
        "02/01",
        "-1/2",
        "999999999/999999999",
    ),
)
VISIT_IDS = (
    *(
        f"{prefix}{n:03d}"
        for prefix in ("AB", "ABC", "00", "É😀", "zz")
        for n in range(12)
    ),
    "",
    "A",
    " AB1",
)
PT_TYPES = ("I/ACUTE",) * 8 + (
    "O/OBS",
    "I/SOU 1",
    "O/SOUTH/2",
    None,
    "",
    "I",
    "II/OO",
    "IO/",
    "i/x",
    "/SOU",
    "Ip/x",
)
DATE_STRINGS = ("1/2/2018", "03/14/2018", "12/31/2017", "2/29/2016") * 2 + (
    *(
        None,
        "",
        "2/29/2018",
        "13/1/2018",
        "0/1/2018",
        "2018-01-02",
        "1/2/18",
        " 1/2/2018",
        "1/2/2018\n",
        "001/2/2018",
    ),
    *("1/1/0001", "10/10/1582", "12/31/9999", "1/1/0000"),
)
DATES = (
    None,
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2018, 10, 5),
    date(2016, 2, 29),
)
CLASSES = ("---", "---", "Self Pay", "self pay", "Medicare", " Padded ", "", None)
RESPONSES = (
    "Agreed",
    "agreed",
    "Disagreed",
    "No Response",
    "Withdrawn/Not Applicable",
    "withdrawn",
    "",
    None,
)
METHODS = (
    "CRS (S)",
    "Drct Code (S)",
    "Annot",
    "Worksheet",
    "Interface",
    "Auto-suggest",
) * 2 + (
    *(
        "Annot/CRS",
        "Doc Evidence",
        "Validate Manually",
        "Codes Codes",
        "Under REC",
        "Transfer",
        "Anatomy",
    ),
    *("Anesthesia", "new method", "Xtra", "xtra cac", "CRS (S) ", "", None),
)

_ACCEPTANCE_VALUES = {
    **dict.fromkeys(("all_suggested", "accepted", "all_coded", "from_cac"), COUNTS),
    **dict.fromkeys(("pct_precision", "pct_recall"), PERCENTS),
}
_DRG_SLOT_VALUES = {
    "drg": DRG_LABELS,
    "wgt": NUMBERS,
    "soi_rom": SOI_ROM,
    "alos": NUMBERS,
    "glos": NUMBERS,
}


def _pad_with_nulls(values: tuple, size_factor: int) -> tuple:
    return values + (None,) * len(values) * (size_factor - 1)


# Maps each table to (max lines per file, candidate values for each column).
_EXTRACT_SPECS = {
    "precision_extract": (
        45,
        {"coder": PEOPLE, "facility": FACILITIES + ("---",) * 14, **_ACCEPTANCE_VALUES},
    ),
    "code_extract": (
        70,
        {
            "coder": PEOPLE,
            "facility": FACILITIES,
            "dx_proc": (*CODE_LABELS, None),
            **_ACCEPTANCE_VALUES,
        },
    ),
    "query_listing": (
        60,
        {
            "visit_id": VISIT_IDS + (None,) * 8,
            "facility": FACILITIES,
            "query_date": DATES,
            "provider_response": RESPONSES,
            **dict.fromkeys(
                ("query_author", "queried_provider", "responding_provider"), PEOPLE
            ),
            **dict.fromkeys(("soi_rom_before", "soi_rom_after"), SOI_ROM),
        },
    ),
    "suggestion_listing": (
        500,
        {
            "dx_proc": _pad_with_nulls(CODE_LABELS, 8),
            "visit_id": VISIT_IDS + (None,) * 8,
            "pt_type": PT_TYPES,
            "disch_date": DATE_STRINGS,
            "coder": PEOPLE,
            "code_action": (
                "Accepted",
                "Accepted",
                "Rejected",
                "Not Accepted",
                "accepted",
                "",
                None,
            ),
        },
    ),
    "visit_listing": (
        700,
        {
            "coder": _pad_with_nulls(PEOPLE, 10),
            "financial_class": _pad_with_nulls(CLASSES, 6),
            "visit_id": VISIT_IDS + (None,) * 8,
            "mrn": ("0000000",),
            "patient_name": ("Patient, Some",),
            "disch_date": DATES,
            "los": (1, 2, 3, 4, 9) * 4 + (0, -1, None),
            "pt_type": PT_TYPES,
            "disch_disposition": ("Home", "", None),
            **dict.fromkeys(
                ("prin_dx", "prin_proc"),
                ("A01-x", "A01 - x", " A 1-x-y", "B02", "-", "", None, '#\\"\\'),
            ),
            **{
                f"{slot}_{name}": values
                for slot in ("sec", "pri")
                for name, values in _DRG_SLOT_VALUES.items()
            },
        },
    ),
    "hac_extract": (
        30,
        {
            "coder": PEOPLE,
            "hac_status": (
                "0-None",
                "0-None",
                "0",
                "1-Kept",
                "2-Changed",
                "20",
                "3-Other",
                " 1",
                "---",
                "",
                None,
            ),
            "total_visits": COUNTS,
            **{
                f"{stage}_{name}": NUMBERS
                for stage in ("pre", "post")
                for name in ("case_mix", "exp_reim", "avg_reim")
            },
        },
    ),
    "casemix_extract": (
        30,
        {
            "grouper": (*GROUPERS, "---", None),
            "coder": PEOPLE,
            "financial_class": CLASSES,
            **dict.fromkeys(
                (
                    "total_visits",
                    "case_mix",
                    "med_case_mix",
                    "surg_case_mix",
                    "avg_los",
                ),
                NUMBERS,
            ),
        },
    ),
    "productivity_extract": (
        25,
        {
            "coder": PEOPLE,
            **dict.fromkeys(
                ("total_visits", "coding_transactions", "hold_transactions"), COUNTS
            ),
            **dict.fromkeys(
                ("total_minutes", "minutes_per_visit"), (None, 0.0, 7.5, 120.0, 999.25)
            ),
        },
    ),
}


def _generate_lines(rng: Random, table: str) -> list[dict]:
    max_lines, column_values = _EXTRACT_SPECS[table]
    lines, line_no = [], 0
    for _ in range(rng.choice([1, max_lines // 2, max_lines, max_lines])):
        line_no += rng.choices([1, 2, 70_000, 5_000_000_000], [90, 6, 3, 1])[0]
        is_duplicate = lines and rng.random() < 0.08
        line = (
            dict(lines[-1])
            if is_duplicate
            else {name: rng.choice(values) for name, values in column_values.items()}
        )
        if table == "visit_listing" and rng.random() < 0.1:
            line |= {f"sec_{name}": line[f"pri_{name}"] for name in _DRG_SLOT_VALUES}
        lines.append({**line, "line_no": line_no})
    return lines


def _generate_sheet_lines(rng: Random, report: str) -> list[dict]:
    headers = [
        cell
        for method in rng.choices(METHODS, k=rng.choice([0, 5, 9, 9]))
        for cell in (method, None)
    ]
    owners = (PEOPLE if report.endswith("_cdr") else FACILITIES) + (
        "Coder",
        "Totals",
        "Last Reviewer/Coder",
    )
    counts = ("0", "3", "12", "40", "160") * 4 + (
        None,
        "",
        " 7 ",
        "---",
        "1.0",
        "-2",
        "1234567890",
        "999999999",
    )
    lines = {
        1: ["Entry methods", "5"],
        11: ["Entry Method", *headers],
        12: ["Owner", "9", "9"],
    }
    for line_no in range(13, 33):
        width = rng.choice([0, 1, 4, *[len(headers) + 2] * 9])
        lines[line_no] = [rng.choice(owners), *rng.choices(counts, k=width)][:width]
    if rng.random() < 0.08:
        del lines[11]
    return [{"line_no": line_no, "cells": cells} for line_no, cells in lines.items()]


def _generate_extract(rng: Random, table: str) -> list[dict]:
    rows = []
    for qtr, hub, report in (
        (qtr, hub, report)
        for qtr in QUARTERS
        for hub in HUBS
        for report in REPORTS_BY_TABLE[table]
    ):
        if qtr == QUARTERS[-1] and rng.random() < 0.15:
            continue
        quarter_start = datetime(2018, rng.choice([4, 7, 10]), 1, tzinfo=timezone.utc)
        file_key = {"qtr": qtr, "hub": hub, "report": report}
        offsets = rng.choice([(-1, 0), (0, 60)])
        for line in (
            _generate_sheet_lines(rng, report)
            if table == "entry_sheets"
            else _generate_lines(rng, table)
        ):
            rows.append(
                {
                    **file_key,
                    **line,
                    "received_at": quarter_start
                    + timedelta(seconds=rng.choice(offsets)),
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_lookups(rng: Random) -> dict[str, list[dict]]:
    flags = ("TRUE", "TRUE", "FALSE", "true", None)
    rules = (
        (1, "visit_id", ["AB", "AB", None, ""]),
        (1, "ptype", ["SOU", "AC"]),
        (1, "visit_id", ["ABC0", "z_", ".*"]),
        (2, "visit_id", ["É😀", "00"]),
        (2, "visit_id", ["00", "ABC001-too-long"]),
        (5, "other", ["AB"]),
        (5, "visit_id", None),
        (None, "visit_id", ["zz"]),
    )
    return {
        "facilities": [
            {
                "facility": facility,
                "fac": rng.choice(["AAA", "AAA", "BBB", "CCC", None]),
                "fac_group": rng.choice(["Hills", "Hills", "Lakes", "", None]),
                "size_class": rng.choice(["large", "small", "0", None]),
                **dict(zip(("hub", "id_field", "id_prefixes"), rule)),
            }
            for facility, rule in zip(LISTED_FACILITIES, rules)
        ],
        "drg_weights": [
            {
                "drg": drg,
                "grouper": grouper,
                "soi": soi,
                "mdc": rng.choice(["5"] * 6 + ["14", "15", "014", None]),
                "med_proc": rng.choice(["M"] * 6 + ["P"] * 5 + ["NA", "m", None]),
                "rel_weight": rng.choice([None, 0.5, 1.25, 3.0]),
                "war": (
                    None if (drg, soi) == (4, 5) else rng.choice([0.0, 0.1, 0.35, 1.7])
                ),
            }
            for drg in range(5)
            for grouper in ("APRDRG", "MSDRG", "aprdrg")
            for soi in range(6)
        ],
        "code_book": [
            {
                "code": code,
                "description": rng.choice([f"About {code}", "", None]),
                "category": rng.choice(["Heart", "Lung", "0", None]),
                **{
                    name: rng.choice(flags)
                    for name in ("is_ccmcc", "is_chronic", "is_unspecified")
                },
            }
            for code in (*CODES, "", "a01.1")
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    tables = {
        **{table: _generate_extract(rng, table) for table in REPORTS_BY_TABLE},
        **_generate_lookups(rng),
    }
    column_values = {
        "hub": HUBS,
        "qtr": QUARTERS,
        "visit_id": ("v", "w", None),
        "facility": FACILITIES,
    }
    column_values["provider_response"] = RESPONSES
    team_queries = [
        {
            "query_id": n,
            **{name: rng.choice(values) for name, values in column_values.items()},
        }
        for n in range(400)
    ]
    return {**tables, "team_queries": team_queries}
