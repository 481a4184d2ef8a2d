from __future__ import annotations

from tallyward.reports.visits import discover_prefixes
from tests.support.compare import rows_of
from tests.support.tables import make_extracts

# (hub, visit ID prefix, patient type, facility on the physician queries, visit count)
SEEDED_VISITS = [
    (1, "N", "I/ACUTE", "North", 99),
    (1, "Nx", "I/ACUTE", "South", 1),
    (1, "N-unasked", "I/ACUTE", None, 3),
    (1, "00000😀1", "I/ACUTE", "South", 5),
    (1, "00000😀2", "I/ACUTE", "West", 6),
    (1, "few", "I/ACUTE", "West", 4),
    (1, "U", "I/ACUTE", "Unlisted", 9),
    (2, "", "I/SOU 1", "South", 5),
    (2, "", "O/WES", "West", 5),
    (2, "", None, "West", 1),
    (3, "A", "I/B", "North", 5),
]


def test_discover_prefixes_recovers_seeded_rules_with_support_and_exceptions(spark):
    visits = [
        {
            "hub": hub,
            "visit_id": f"{prefix}{i}-{group}",
            "pt_type": pt_type,
            "facility": facility,
        }
        for group, (hub, prefix, pt_type, facility, count) in enumerate(SEEDED_VISITS)
        for i in range(count)
    ]
    facilities = [
        {"facility": name, "id_field": "ptype", "id_prefixes": ["A"]}
        for name in ("North", "South", "West")
    ]
    extracts = make_extracts(
        spark,
        visit_listing=visits * 2,
        query_listing=visits[:110],
        team_queries=[{**visit, "qtr": "2018.3"} for visit in visits[90:]],
        facilities=facilities,
    )
    rules_df, exceptions_df = discover_prefixes(extracts)
    assert rows_of(rules_df) == [
        (1, "visit_id", "00000😀1", "South", 5, 0, 5),
        (1, "visit_id", "00000😀2", "West", 6, 0, 6),
        (1, "visit_id", "N", "North", 99, 1, 103),
        (2, "ptype", "S", "South", 5, 0, 5),
        (2, "ptype", "W", "West", 5, 0, 5),
        (3, "visit_id", "A", "North", 5, 0, 5),
    ]
    assert rows_of(exceptions_df, "hub", "visit_id", "facility", "rule_facility") == [
        (1, "Nx0-1", "South", "North"),
        *[(1, f"few{i}-5", "West", None) for i in range(4)],
        (2, "0-9", "West", None),
    ]
