from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyward.llm import convnet, jobs
from tallyward.llm.convnet import TrainingConfig, train
from tallyward.llm.toxicity import (
    classify_toxicity,
    calibrate_language_thresholds,
    score_toxicity,
    sample_training_data,
)
from tests.llm.samples import make_documents_df, collect_sorted, prose
from tests.support.compare import rows_of
from tests.support.tables import make_df

# Nonsense words that stand in for insults, made up for the test.
INSULTS = ["grumbix", "snarkle", "blorft"]


def insulting(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


TEXTS = [(insulting if seed % 4 == 0 else prose)(seed, 80) for seed in range(240)]
LABELS = np.array([int(seed % 4 == 0) for seed in range(240)])


@pytest.fixture(scope="module")
def network():
    return train(pa.array(TEXTS), LABELS)


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(
        spark,
        "doc_id bigint, label int",
        [*enumerate(LABELS.tolist()), (240, None), (None, 1)],
    )


def test_classifies_unseen_texts_without_truncation(network):
    long_text = prose(300, 40_000)
    texts = [
        insulting(301, 50),
        f"{long_text} SNARKLE!",
        "blorft",
        prose(302, 50),
        long_text,
        "",
        None,
    ]
    assert (network.probabilities(pa.array(texts)) >= 0.7).tolist() == [True] * 3 + [
        False
    ] * 4


def test_scores_are_independent_of_batching_and_block_size(network, monkeypatch):
    texts = [TEXTS[1], "", "grumbix", TEXTS[2], TEXTS[0]]
    unbatched_scores = [network.probabilities(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(convnet, "_BLOCK_WORDS", 7)
    assert network.probabilities(pa.array(texts)) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_scores_match_reference_forward_pass(network):
    def compute_probability(text: str) -> float:
        padding = [0] * network.width
        words = re.findall(r"\w+", text.lower())
        embedding_ids = [
            network.rows_of(convnet._words(pa.array([word])).hashes)[0]
            for word in words
        ]
        vectors = network.embeddings[[*padding, *embedding_ids, *padding]]
        logit = network.output_bias[0]
        windows = [
            vectors[start : start + network.width].ravel()
            for start in range(len(words) + network.width)
        ]
        for weights, bias, output_weight in zip(
            network.filters, network.filter_bias, network.output
        ):
            logit += output_weight * max(
                0, max(weights @ window for window in windows) + bias
            )
        return 1 / (1 + np.exp(-logit))

    texts = [*TEXTS[:6], "", "Blorft!", "an unheard-of word"]
    assert network.probabilities(pa.array(texts)) == pytest.approx(
        list(map(compute_probability, texts)), rel=1e-4
    )


def test_score_equal_to_threshold_is_toxic(spark):
    untrained_model = train(pa.array([], pa.string()), np.array([], int))
    assert rows_of(
        score_toxicity(make_documents_df(spark, ["any"]), untrained_model, 0.5),
        "score",
        "predicted",
    ) == [(0.5, 1)]


def test_training_preserves_filter_widths(network):
    filter_widths = (
        (network.filters.reshape(len(network.filters), network.width, -1) != 0)
        .any(axis=2)
        .sum(axis=1)
    )
    assert filter_widths.tolist() == [1] * 8 + [2] * 8 + [3] * 8


def test_gradients_match_finite_differences():
    texts, targets = pa.array(TEXTS[:8]), LABELS[:8]
    net = train(pa.array(TEXTS), LABELS, TrainingConfig(min_steps=3, epochs=0))
    words = convnet._words(texts)
    dense_grads, embedding_ids, embedding_grads = net.gradients(
        np.split(net.rows_of(words.hashes), words.bounds[1:-1]), targets
    )
    insult_id = net.rows_of(convnet._words(pa.array(INSULTS)).hashes)[1]

    def compute_loss() -> float:
        return -np.log(np.abs(1 - targets - net.probabilities(texts))).mean()

    for weights, index, grad in [
        (net.filters, (9, 0), dense_grads[0][9, 0]),
        (net.output, 3, dense_grads[2][3]),
        (
            net.embeddings,
            (insult_id, 0),
            embedding_grads[embedding_ids == insult_id, 0].sum(),
        ),
    ]:
        base_loss = compute_loss()
        weights[index] += 1e-3
        assert grad and (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            grad, rel=0.05
        )
        weights[index] -= 1e-3


def test_calibrates_threshold_per_language(spark):
    scores = {"low": (0.105, 0.305), "high": (0.805, 0.955), None: (0.1, 0.9)}
    rows = [
        (lang, class_scores[label], label)
        for lang, class_scores in scores.items()
        for label in (0, 1)
    ] * 10 + [("rare", 0.2, 1)]
    thresholds_df = calibrate_language_thresholds(
        make_df(spark, "lang string, score double, label int", rows)
    )
    assert rows_of(thresholds_df) == [(None, 0.7), ("high", 0.81), ("low", 0.3)]


def test_training_sample_respects_limits_without_truncating_texts(spark, labels):
    rows = sample_training_data(
        make_documents_df(spark, TEXTS), labels, max_per_class=10, max_bytes=6000
    ).collect()
    assert 10 < len(rows) < 20 and sum(len(row.text) for row in rows) <= 6000
    assert all(
        (row.text, row.label) == (TEXTS[row.doc_id], LABELS[row.doc_id]) for row in rows
    )


def test_classifies_edge_case_rows(spark, labels):
    texts = [*TEXTS, None, "", *[insulting(400, 30_000)] * 2, prose(401, 50)]
    langs = ["en"] * 240 + [None, "en", "xx", "xx", None]
    docs_df = make_documents_df(
        spark,
        texts,
        [*range(243), 242, None],
        lang=langs,
        label="mine",
        score="mine",
        threshold=0,
    )
    rows = collect_sorted(classify_toxicity(docs_df, labels))[240:]
    assert (
        [row["predicted"] for row in rows]
        == [row["flagged"] for row in rows]
        == [0, 0, 1, 1, 0]
    )
    assert (
        rows[0]["score"] == pytest.approx(rows[1]["score"])
        and rows[2]["threshold"] == 0.7
    )


def test_handles_empty_documents_or_labels(spark, labels):
    assert (
        classify_toxicity(make_documents_df(spark, [], lang="en"), labels).count() == 0
    )
    assert (
        rows_of(
            classify_toxicity(
                make_documents_df(spark, TEXTS[:2], lang="en"), labels.limit(0)
            ),
            "score",
        )
        == [(0.5,)] * 2
    )


def test_job_beats_baseline_accuracy_on_held_out_labels(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    rows = jobs.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted == row.toxic for row in held_out]) > np.mean(
        [not row.toxic for row in held_out]
    )


def test_job_recall_and_false_positive_rate_on_held_out_labels(spark, large_dir):
    scores_df = jobs.toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = scores_df.join(jobs.read_table(spark, large_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.025, positive_rates
