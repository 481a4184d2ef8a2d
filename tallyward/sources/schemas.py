"""Schemas of the nine extract tables and three lookup tables, and the source reports of each extract table."""

from __future__ import annotations

_FILE_DDL = "hub bigint, qtr string, report string, received_at timestamp"
_LINE_DDL = f"{_FILE_DDL}, line_no bigint"
_ACCEPTANCE_DDL = "all_suggested bigint, accepted bigint, pct_precision double, all_coded bigint, from_cac bigint, pct_recall double"

SCHEMAS = {
    "precision_extract": f"{_LINE_DDL}, coder string, facility string, {_ACCEPTANCE_DDL}",
    "code_extract": f"{_LINE_DDL}, coder string, facility string, dx_proc string, {_ACCEPTANCE_DDL}",
    "entry_sheets": f"{_LINE_DDL}, cells array<string>",
    "query_listing": f"""{_FILE_DDL}, author_heading string, facility_heading string, total_visits bigint,
        total_queries bigint, visit_id string, mrn string, patient_name string, gender string, admit_date date,
        query_date date, query_author string, facility string, queried_provider string, responding_provider string,
        provider_response string, soi_rom_before string, soi_rom_after string, remarks string""",
    "suggestion_listing": f"""{_LINE_DDL}, dx_proc string, total_codes bigint, visit_id string, mrn string,
        pt_type string, admit_date string, disch_date string, coder string, code_action string""",
    "visit_listing": f"""{_LINE_DDL}, coder string, financial_class string, total_visits bigint, visit_id string,
        mrn string, patient_name string, admit_date date, disch_date date, los int, pt_type string,
        disch_disposition string, prin_dx string, prin_proc string,
        sec_drg string, sec_wgt string, sec_soi_rom string, sec_alos string, sec_glos string,
        pri_drg string, pri_wgt string, pri_soi_rom string, pri_alos string, pri_glos string""",
    "hac_extract": f"""{_LINE_DDL}, coder string, hac_status string, total_visits bigint,
        pre_case_mix string, pre_exp_reim string, pre_avg_reim string,
        post_case_mix string, post_exp_reim string, post_avg_reim string""",
    "casemix_extract": f"""{_LINE_DDL}, grouper string, coder string, financial_class string, total_visits string,
        case_mix string, med_case_mix string, surg_case_mix string, avg_los string""",
    "productivity_extract": f"""{_LINE_DDL}, coder string, total_visits bigint, coding_transactions bigint,
        hold_transactions bigint, total_minutes double, minutes_per_visit double""",
    "team_queries": """query_id bigint, hub bigint, qtr string, visit_id string, facility string,
        provider_response string, query_date date, query_author string""",
    "facilities": """facility string, fac string, hub bigint, fac_group string, size_class string,
        name_internal string, id_field string, id_prefixes array<string>""",
    "drg_weights": """drg bigint, grouper string, soi bigint, title string, mdc string, med_proc string,
        rel_weight double, war double""",
    "code_book": """code string, code_set string, description string, is_ccmcc string, is_chronic string,
        is_unspecified string, category string""",
}

# Primary key columns of each lookup table.
LOOKUP_KEYS = {
    "facilities": ("facility",),
    "drg_weights": ("drg", "grouper", "soi"),
    "code_book": ("code",),
}

# Report files expected from every hub each quarter, keyed by target table.
REPORTS_BY_TABLE = {
    "precision_extract": (
        "CAC001_ip_dx",
        "CAC001_ip_px",
        "CAC001_op_dx",
        "CAC001_op_px",
    ),
    "code_extract": (
        "CAC003_ip_cdr",
        "CAC003_ip_fac",
        "CAC003_op_cdr",
        "CAC003_op_fac",
    ),
    "entry_sheets": (
        "CAC007_ip_dx_cdr",
        "CAC007_ip_dx_fac",
        "CAC007_ip_px_cdr",
        "CAC007_ip_px_fac",
        "CAC007_op_dx_cdr",
        "CAC007_op_dx_fac",
        "CAC007_op_px_cdr",
        "CAC007_op_px_fac",
    ),
    "query_listing": ("CDI09d",),
    "suggestion_listing": ("CAC008",),
    "visit_listing": ("IP004",),
    "hac_extract": ("IP003_mcr",),
    "casemix_extract": ("IPPlus001",),
    "productivity_extract": ("Prod016_ip", "Prod016_op"),
}
ALL_REPORTS = tuple(
    sorted(report for reports in REPORTS_BY_TABLE.values() for report in reports)
)


def get_reports_with_suffix(table: str, suffix: str) -> list[str]:
    """Return the table's report names that end in ``suffix``, such as ``_cdr`` for per-coder reports."""
    return [report for report in REPORTS_BY_TABLE[table] if report.endswith(suffix)]
