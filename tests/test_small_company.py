"""Check reports against hand-calculated values for a synthetic company with three coders and three facilities."""

from __future__ import annotations

import pytest

from tallyward import jobs
from tests.support.ahead import submit_test_jobs
from tests.support.compare import rows_of
from tests.support.tables import write_tables

# Coder, facility, suggested/accepted/coded counts, minutes, and code counts per entry method.
STAFF = [
    ("al", "North", 200, 180, 200, 60.0, ("80", "2", "0", "18")),
    ("bo", "South", 400, 200, 500, 240.0, ("10", "50", "40")),
    ("cy", "West", 150, 0, 100, 100.0, ("0", "100", "0")),
]
# Visits per coder: ID, DRG, severity/mortality risk, and length of stay. Every DRG has an expected stay of three days.
VISITS = {
    "al": [("N1", 1, "3/3", 2), ("N2", 2, "2/2", 4)],
    "bo": [("S1", 1, "1/1", 4), ("S2", 1, "3/1", 2), ("N3", 2, "1/1", 2)],
    "cy": [("W1", 1, "1/1", 5)],
}
QUERIES = [
    ("al", "North", "1/1", "2/2"),
    ("al", "North", "2/2", "2/1"),
    ("bo", "North", "1/1", None),
]
CODES = {
    "al": [("OK", 200, 200), ("BAD", 30, 3), ("FINE", 30, 30)],
    "bo": [("BAD", 10, 0), ("FINE", 70, 10), ("RARE", 40, 4)],
}


def _tables() -> dict[str, list[dict]]:
    headers = ["Entry Method", "Evidence", "CRS (S)", "Worksheet", "Drct Code"]
    count_columns = ("all_suggested", "accepted", "all_coded")
    return {
        "facilities": [
            {
                "facility": name,
                "hub": 1,
                "fac_group": region,
                "id_field": "visit_id",
                "id_prefixes": [name[0]],
            }
            for name, region in [
                ("North", "Hills"),
                ("South", "Hills"),
                ("West", "Coast"),
            ]
        ],
        "precision_extract": [
            {
                "coder": f"({coder})",
                "facility": facility_label,
                **dict(zip(count_columns, (suggested, accepted, coded))),
                "pct_precision": 100 * accepted / suggested,
                "pct_recall": 100 * accepted / coded,
            }
            for coder, facility, suggested, accepted, coded, *_ in STAFF
            for facility_label in (facility, "---")
        ],
        "productivity_extract": [
            {"coder": f"({row[0]})", "total_visits": 2, "total_minutes": row[5]}
            for row in STAFF
        ],
        "entry_sheets": [
            {"report": f"CAC007_ip_dx_{level}", "line_no": line_no, "cells": cells}
            for level, template in [("cdr", "({0})"), ("fac", "{1}")]
            for line_no, cells in [
                (11, headers),
                *enumerate([[template.format(*row), *row[6]] for row in STAFF], 13),
            ]
        ],
        "visit_listing": [
            {
                "coder": f"({coder})",
                "visit_id": visit_id,
                "pt_type": "I/ACUTE",
                "los": days,
            }
            | {
                "pri_drg": f"{drg}-Title (APR v35)",
                "pri_soi_rom": soi_rom,
                "pri_glos": "3",
            }
            for coder, visits in VISITS.items()
            for visit_id, drg, soi_rom, days in visits
        ],
        "drg_weights": [
            {
                "drg": drg,
                "grouper": "APRDRG",
                "soi": soi,
                "med_proc": drg_type,
                "war": soi - 1.0,
            }
            for drg, drg_type in [(1, "M"), (2, "P")]
            for soi in (1, 2, 3)
        ],
        "query_listing": [
            {
                "query_author": f"({coder})",
                "facility": facility,
                "visit_id": "v",
                "provider_response": "Agreed",
            }
            | {"soi_rom_before": before, "soi_rom_after": after}
            for coder, facility, before, after in QUERIES
        ],
        "team_queries": [
            {
                "qtr": "2018.1",
                "facility": "South",
                "visit_id": "S1",
                "provider_response": "Agreed",
            }
        ],
        "code_extract": [
            {
                "report": report,
                "coder": f"({coder})",
                "facility": "North",
                "dx_proc": f"Dx: {code}-x",
            }
            | dict(zip(count_columns, (suggested, accepted, accepted)))
            for coder, codes in CODES.items()
            for code, suggested, accepted in codes
            for report in ("CAC003_ip_cdr", "CAC003_ip_fac")
        ],
        "code_book": [
            {"code": "FINE", "is_chronic": "TRUE"},
            {"code": "BAD", "is_unspecified": "TRUE"},
        ],
        "casemix_extract": [{"coder": "(al)", "grouper": "Homegrown"}],
    }


# Job name -> (columns to compare, all expected rows).
EXPECTED = {
    "coder_body_of_work": (
        "coder_id coded never_accepts volume_rank",
        [("al", 200, False, 2), ("bo", 500, False, 1), ("cy", 100, True, 3)],
    ),
    "coder_box_score": (
        "coder_id at_bats hits runs minutes_per_day stolen_base putout",
        [
            ("al", 2, 2, 1, 10, True, True),
            ("bo", 3, 2, 1, 30, False, False),
            ("cy", 1, 0, 0, 20, True, False),
        ],
    ),
    "coder_drg_pace": (
        "coder_id n_cases expected_minutes_per_day stolen_bases caught_stealing",
        [("al", 2, 175 / 9, 2, 0), ("bo", 3, 275 / 12, 0, 3), ("cy", 1, 20, 1, 0)],
    ),
    "coder_entry_mix": (
        "coder_id cac_share cdi_share man_share man_auto_share",
        [("al", 0.8, 0, 0.2, 0.1), ("bo", 0.1, 0.4, 0.5, 1), ("cy", 0, 0, 1, 1)],
    ),
    "coder_scorecard": (
        "coder_id precision_pct recall_pct man_pct minutes_per_visit meets_precision_goal meets_manual_goal",
        [
            ("al", 90, 90, 20, 30, True, True),
            ("bo", 50, 40, 50, 120, False, False),
            ("cy", 0, 0, 100, 50, False, False),
        ],
    ),
    "coder_war": (
        "coder_id war_med war_surg quadrant",
        [("al", 2, 1, 2), ("bo", 1, 0, 0), ("cy", 0, 0, 0)],
    ),
    "code_refusal_cause": (
        "code n_coders suggested n_adopters adopter_accepted cause",
        [
            ("BAD", 2, 40, 1, 3, "engine"),
            ("FINE", 2, 100, 1, 30, "adoption"),
            ("RARE", 1, 40, 0, 0, "unclear"),
        ],
    ),
    "facility_code_patterns": (
        "pattern n_codes coded coded_share",
        [
            ("ccmcc", 0, 0, 0),
            ("chronic", 1, 40, 40 / 247),
            ("unspecified", 1, 3, 3 / 247),
        ],
    ),
    "facility_precision_recall": (
        "facility precision_fac precision_hub precision_max_grp precision_sd_grp",
        [
            ("North", 0.9, 38 / 75, 0.9, 0.08**0.5),
            ("South", 0.5, 38 / 75, 0.9, 0.08**0.5),
            ("West", 0, 38 / 75, 0, None),
        ],
    ),
    "facility_query_context": (
        "facility query_rate combined_rate mean_severity reading",
        [
            ("North", 1, 1, 4, "queries"),
            ("South", 0, 0.5, 3, "rarely_queries"),
            ("West", 0, 0, 2, "rarely_queries"),
        ],
    ),
    "facility_query_correlations": (
        "rate versus n_facilities mean_x correlation",
        [
            ("coders", "precision", 3, 1 / 3, 13 / 244**0.5),
            ("coders", "severity", 3, 1 / 3, 0.75**0.5),
            ("combined", "precision", 3, 0.5, (243 / 244) ** 0.5),
            ("combined", "severity", 3, 0.5, 1),
        ],
    ),
    "facility_scorecard": (
        "facility precision_pct cdi_pct",
        [("North", 90, 0), ("South", 50, 40), ("West", None, 0)],
    ),
    "facility_volumes": (
        "facility n_accounts patient_days account_share",
        [("North", 3, 8, 1 / 2), ("South", 2, 6, 1 / 3), ("West", 1, 5, 1 / 6)],
    ),
    "grouper_inventory": (
        "grouper_text grouper n_lines",
        [("APR v35", "APRDRG", 6), ("Homegrown", None, 1)],
    ),
    "hub_overview": (
        "hub n_coders n_accounts n_queries coded",
        [(None, 3, 6, 3, 800), (1, 3, 6, 3, 800)],
    ),
    "local_query_standings": (
        "level_value coder_id query_rate peer_rate low_rank",
        [
            *[
                ("1", "al", 1, 0.5, 3),
                ("1", "bo", 1 / 3, 0.5, 2),
                ("1", "cy", 0, 0.5, 1),
            ],
            *[
                ("North", "al", 1, 1, 1),
                ("North", "bo", 1, 1, 1),
                ("South", "bo", 0, 0, 1),
                ("West", "cy", 0, 0, 1),
            ],
        ],
    ),
    "query_severity_impact": (
        "coder_id n_rated n_raised n_lowered mean_gain",
        [("al", 2, 1, 1, 0.5), ("bo", 0, 0, 0, None)],
    ),
    "top_coders": (
        "metric place coder_id rate",
        [
            ("precision", 1, "al", 0.9),
            ("precision", 2, "bo", 0.5),
            ("recall", 1, "al", 0.9),
            ("recall", 2, "bo", 0.4),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("company"), _tables())
    yield from submit_test_jobs(
        request, lambda name: getattr(jobs, name)(spark, input_dir).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_values(name, results):
    columns, expected_rows = EXPECTED[name]
    assert rows_of(results[name].result(), *columns.split()) == [
        pytest.approx(row) for row in expected_rows
    ]


def test_facility_is_covered_by_cdi_when_combined_rate_reaches_company_rate(
    spark, tmp_path
):
    # A second team query raises South's rate to 2/2 accounts and the company's to 5/6. West's is withdrawn, so excluded.
    tables = _tables()
    responses = {"South": "Agreed", "West": "Withdrawn/Not Applicable"}
    queries = [
        {
            "qtr": "2018.1",
            "visit_id": "v",
            "facility": facility,
            "provider_response": responses[facility],
        }
        for facility in responses
    ]
    tables["team_queries"] += queries
    context_df = jobs.facility_query_context(spark, write_tables(tmp_path, tables))
    assert rows_of(context_df, "facility", "combined_rate", "reading") == [
        ("North", 1, "queries"),
        ("South", 1, "covered_by_cdi"),
        ("West", 0, "rarely_queries"),
    ]
