from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyward.llm import jobs
from tallyward.llm.lexical_search import search
from tests.llm.brute_force import rank_documents
from tests.llm.samples import make_documents_df, prose
from tests.support.compare import rows_of
from tests.support.tables import make_df

ITEM_SCHEMA = "item_id bigint, text string"
DOCS = [
    *[(doc_id, prose(doc_id, 5 + 7 * doc_id)) for doc_id in range(40)],
    *[(doc_id, "Red fox, RED sky") for doc_id in range(70, 50, -1)],
    *[
        (-(2**63), "red fox"),
        (2**63 - 1, "red fox"),
        (80, "red fox"),
        (80, "red fox"),
        (80, "grey wolf"),
    ],
    *[
        (81, None),
        (82, ""),
        (83, "?! _"),
        (None, "grey grey wolf"),
        (84, "École_x9\0naïve — 東京"),
        (85, "école"),
    ],
    (86, prose(99, 60_000) + " wolf"),
]
ITEMS = [
    *[(item_id, prose(100 + item_id, 12)) for item_id in range(6)],
    *[
        (6, "red red fox"),
        (6, "red red fox"),
        (6, "wolf"),
        (None, "grey"),
        (7, None),
        (8, ""),
        (9, "..."),
        (10, "zzz"),
    ],
    *[(11, "École X9 東京"), (12, "sky"), (13, prose(7, 3000))],
]


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 1500], ids=["one block", "several blocks"]
)
def test_rankings_match_brute_force(spark, max_bytes):
    doc_ids, texts = zip(*DOCS)
    docs_df = make_documents_df(
        spark, list(texts), list(doc_ids), score="mine", item=1
    ).repartition(5)
    items_df = make_df(
        spark, f"{ITEM_SCHEMA}, doc_id int", [(*item, 3) for item in ITEMS]
    )
    result_df = search(docs_df, items_df, top=4, max_indexed_bytes=max_bytes)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(rows_of(result_df)) == Counter(rank_documents(DOCS, ITEMS, top=4))
    assert rows_of(result_df.filter("item_id = 12"), "rank", "doc_id") == [
        (1, 51),
        (2, 52),
        (3, 53),
        (4, 54),
    ]


def test_bm25_score_matches_hand_computed_value(spark):
    # The IDF weight is floor(1000 * ln(6 / 3)) = 693, and the length normalization is 75 + 25 * 3 * 2 // 4 = 112.
    result_df = search(
        make_documents_df(spark, ["a b a", "c"]),
        make_df(spark, "item_id string, text string", [("q", "A a")]),
    )
    assert rows_of(result_df) == [
        ("q", 1, 0, 2 * 693 * (2_000_000_000 // (2000 + 12 * 112)))
    ]


def test_term_with_zero_idf_returns_no_results(spark):
    assert (
        search(
            make_documents_df(spark, ["the"] * 600),
            make_df(spark, ITEM_SCHEMA, [(1, "the")]),
        ).count()
        == 0
    )


def test_empty_inputs(spark):
    items_df = make_df(spark, ITEM_SCHEMA, [(1, "a")])
    for texts, queries_df in [
        ([], items_df),
        ([None, ""], items_df),
        (["a"], items_df.limit(0)),
    ]:
        assert search(make_documents_df(spark, texts), queries_df).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = rank_documents(
        rows_of(docs, "doc_id", "text"), rows_of(items, "item_id", "text")
    )
    assert rows_of(jobs.benchmark_neighbours(spark, sample_dir)) == expected
