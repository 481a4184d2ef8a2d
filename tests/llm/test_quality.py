from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import frames, jobs, quality_rules
from tallyward.llm.frames import (
    get_keyed_texts,
    get_valid_labels,
    get_labelled_texts,
    prefilter_by_keys,
)
from tallyward.llm.quality_classifier import (
    feature_column,
    fit_discriminant,
    score_quality,
    extract_text_features,
)
from tallyward.llm.quality_rules import (
    apply_quality_rules,
    count_ngrams,
    fit_log_ratios,
)
from tallyward.llm.words import TokenizedTexts
from tests.llm.brute_force import compute_word_stats
from tests.llm.samples import make_documents_df, collect_sorted, junk, prose
from tests.support.compare import rows_of
from tests.support.tables import make_df

GOOD = [prose(seed, 60 + 3 * seed) for seed in range(80)]
LOW_QUALITY_TEXTS = [junk(seed, 60 + seed) for seed in range(100, 140)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    prose(200, 50_000),
    junk(200, 50_000),
    "x" * 300_000,
    prose(201, 80),
    prose(201, 80),
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab \n\r\x0b\x1c\xa0#😀\0", max_size=40), max_size=5)
)
def test_statistics_match_brute_force(texts):
    actual = quality_rules._compute_text_statistics(
        pa.array(["skipped", *texts], pa.string())[1:], np.zeros(4)
    ).to_pylist()
    assert actual == [{**compute_word_stats(text), "log_ratio": 0.0} for text in texts]


def test_word_hash_covers_entire_word():
    words = ["a" * size + suffix for size in range(80) for suffix in ("b", "c", "\0")]
    hashes = TokenizedTexts(pa.array([" ".join(words)] * 2)).hashes.reshape(2, -1)
    assert len(set(hashes[0])) == len(words) and (hashes[0] == hashes[1]).all()


def test_log_ratio_matches_hand_computed_value(spark):
    corpus_df = make_documents_df(spark, ["good", "good", "good", "bad", None])
    ratios = fit_log_ratios(corpus_df, corpus_df.filter("doc_id < 2"), prior=1)
    scores = [
        row["log_ratio"]
        for row in collect_sorted(
            apply_quality_rules(make_documents_df(spark, ["good", "good bad"]), ratios)
        )
    ]
    good_log_ratio = math.log((2 + 1) / (1.5 + 1))
    bad_log_ratio = math.log(1 / (0.5 + 1))
    assert scores == pytest.approx(
        [good_log_ratio, (good_log_ratio + bad_log_ratio) / 3]
    )


def test_log_ratios_and_kept_flags_match_brute_force(spark):
    def extract_ngrams(text: str) -> list:
        punctuation = re.escape(string.punctuation)
        words = re.findall(rf"[{punctuation}]+|[^\s{punctuation}]+", text)
        return [*words, *zip(words, words[1:])]

    texts = GOOD[:3] * 4 + LOW_QUALITY_TEXTS[:3] * 4
    n_trusted = 12
    raw_counts, trusted_counts = (
        Counter(ngram for text in subset for ngram in extract_ngrams(text))
        for subset in (texts, texts[:n_trusted])
    )
    ratios = {
        ngram: (trusted_counts[ngram] + 5)
        / (n * trusted_counts.total() / raw_counts.total() + 5)
        for ngram, n in raw_counts.items()
    }
    expected = [
        np.mean([math.log(ratios[ngram]) for ngram in extract_ngrams(text)])
        for text in texts
    ]

    corpus_df = make_documents_df(spark, texts).coalesce(1)
    fitted_ratios = fit_log_ratios(
        corpus_df, corpus_df.filter(f"doc_id < {n_trusted}"), n_buckets=1 << 22
    )
    rows = collect_sorted(apply_quality_rules(corpus_df, fitted_ratios))
    assert [row["log_ratio"] for row in rows] == pytest.approx(expected)
    assert [row["kept"] for row in rows] == [score >= -0.25 for score in expected]


def test_features_match_brute_force():
    def compute_features(text: str) -> list[float]:
        words = text.split()
        n_words = len(words) + 10
        n_bytes = len(text.encode()) + 60
        char_classes = [
            "!#$%&*+/<=>@[\\]^_`{|}~",
            string.ascii_uppercase,
            string.digits,
            ".,;:?",
        ]
        fractions = [
            sum(char in char_class for char in text) / n_bytes
            for char_class in char_classes
        ]
        fractions += [
            compute_word_stats(text)["n_repeat_words"] / n_words,
            sum(map(str.__eq__, words, words[1:])) / n_words,
        ]
        return [
            math.log(n_words),
            math.log(n_bytes / n_words),
            *[math.asin(fraction**0.5) for fraction in fractions],
        ]

    texts = [*GOOD[:3], *LOW_QUALITY_TEXTS[:4], "", "É é é 42 (x-y)"]
    assert extract_text_features(pa.array(texts)) == pytest.approx(
        np.array(list(map(compute_features, texts)))
    )


def test_rules_keep_unseen_prose_and_reject_junk(spark):
    ratios = fit_log_ratios(
        make_documents_df(spark, GOOD + LOW_QUALITY_TEXTS),
        make_documents_df(spark, GOOD[:40]),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(300, 50),
        prose(300, 49),
        *[junk(seed, 200) for seed in range(300, 304)],
    ]
    rows = collect_sorted(
        apply_quality_rules(
            make_documents_df(spark, texts, kept="mine", bucket=1), ratios
        )
    )
    assert [row["doc_id"] for row in rows if row["kept"]] == [3, 6, 7, 8]
    assert [row["doc_id"] for row in rows if row["base_failed"]] == [
        0,
        1,
        2,
        5,
        9,
        12,
        13,
    ]
    assert all(
        row.items() >= {**compute_word_stats(row["text"]), "bucket": 1}.items()
        for row in rows
    )


def test_rules_handle_empty_trusted_set_and_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    ratios = fit_log_ratios(make_documents_df(spark, GOOD), empty_df)
    assert not ratios.any() and not count_ngrams(empty_df).any()
    assert (
        apply_quality_rules(
            make_documents_df(spark, GOOD[:1]), ratios, min_log_ratio=0.0
        )
        .first()
        .kept
    )
    assert apply_quality_rules(empty_df, ratios).count() == 0


@pytest.fixture(scope="module")
def model(spark):
    return fit_discriminant(
        make_documents_df(
            spark,
            [*GOOD, *LOW_QUALITY_TEXTS, "no label"],
            label=[1] * 80 + [0] * 40 + [None],
        ),
        0.3,
        0.2,
    )


def test_discriminant_matches_numpy_reference(model):
    class_features = [
        extract_text_features(pa.array(texts)) for texts in (LOW_QUALITY_TEXTS, GOOD)
    ]
    covariances = [np.cov(features.T, bias=True) for features in class_features]
    pooled_cov = sum(covariances) / 2
    shrinkage_target = np.diag(
        np.maximum(
            np.diag(pooled_cov)
            + np.var([features.mean(axis=0) for features in class_features], axis=0),
            1e-4,
        )
    )
    test_features = extract_text_features(pa.array([prose(500, 70), junk(500, 70)]))
    for class_model, features, class_cov in zip(
        (model.poor, model.good), class_features, covariances
    ):
        covariance = 0.8 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.2 * shrinkage_target
        centred = test_features - features.mean(axis=0)
        distances = np.diag(centred @ np.linalg.inv(covariance) @ centred.T)
        expected = (
            np.log((len(features) + 1) / 122)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert class_model.log_weight(test_features) == pytest.approx(expected)


def test_scores_edge_case_texts(spark, model):
    rows = collect_sorted(
        score_quality(
            make_documents_df(spark, EDGE_CASE_TEXTS, score="mine", x=1), model
        )
    )
    assert all(
        0 <= row["score"] <= 1
        and row["predicted"] == (row["score"] >= 0.7)
        and row["x"] == 1
        for row in rows
    )
    assert rows[0]["score"] == pytest.approx(rows[1]["score"]) and rows[6][
        "score"
    ] == pytest.approx(rows[7]["score"])
    assert [row["predicted"] for row in rows[3:5]] == [1, 0]
    assert score_quality(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(("n_good", "score"), [(0, 0.5), (3, 0.8)])
def test_missing_class_falls_back_to_prior(spark, n_good, score):
    model = fit_discriminant(make_documents_df(spark, GOOD[:n_good], label=1))
    row = score_quality(
        make_documents_df(spark, LOW_QUALITY_TEXTS[:1]), model, accept_at=0.5
    ).first()
    assert (row.score, row.predicted) == (pytest.approx(score), 1)


def test_drops_invalid_and_duplicate_labels(spark):
    labels_df = make_df(
        spark,
        "doc_id bigint, quality int",
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0), (4, 7)],
    )
    assert rows_of(get_valid_labels(labels_df, "quality")) == [(1, 1), (3, 0)]


def test_label_join_above_broadcast_limit_matches_broadcast_join(spark, monkeypatch):
    docs_df = make_documents_df(spark, GOOD + LOW_QUALITY_TEXTS)
    labels_df = make_df(spark, "doc_id int, label int", [(3, 1), (90, 0), (500, 1)])
    broadcast_rows = rows_of(get_labelled_texts(docs_df, labels_df, feature_column()))
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert (
        len(broadcast_rows) == 2
        and rows_of(get_labelled_texts(docs_df, labels_df, feature_column()))
        == broadcast_rows
    )
    assert rows_of(prefilter_by_keys(docs_df, labels_df, "doc_id"), "doc_id") == [
        (3,),
        (90,),
    ]


def test_rows_with_null_ids_get_distinct_keys(spark):
    assert len(
        set(
            rows_of(
                get_keyed_texts(make_documents_df(spark, GOOD, [None] * len(GOOD))),
                "doc_id",
            )
        )
    ) == len(GOOD)


def test_classifier_job_accuracy_on_held_out_labels(spark, sample_dir):
    rows = (
        jobs.quality_scores(spark, sample_dir)
        .join(jobs.read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )


def test_rules_job_agrees_with_labels(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    rows = jobs.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept == row.quality for row in rows if not row.base_failed])
        >= 0.98
    )
