"""Score texts for toxicity with a convolutional network, and calibrate a threshold for each language.

The network is trained on a bounded sample of labelled texts. Documents are scored without truncation, and thresholds
are calibrated on all labelled documents held out from training. Language is not a model feature.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyward.llm.convnet import ConvNet, TrainingConfig, train
from tallyward.llm.frames import stored
from tallyward.llm.words import apply_text_udf
from tallyward.operators.joins import null_safe_join

TOXICITY_THRESHOLD = 0.7
MAX_TEXTS_PER_CLASS = 6_000
MAX_SAMPLE_BYTES = 40_000_000
MIN_CALIBRATION_TEXTS = 10
# Hold out one in N labelled documents, so that even a small table leaves data for threshold calibration.
_HOLDOUT_MODULUS = 5


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_TEXTS_PER_CLASS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Sample up to ``max_per_class`` documents per label, with at most ``max_bytes`` of text in total.

    Returns ``doc_id``, ``label`` and the full ``text``. Sampling depends only on the ids, and texts are deduplicated.
    """
    id_hash = xxhash64("doc_id")
    eligible = labels.select("doc_id", "label").filter(
        pmod(id_hash, lit(_HOLDOUT_MODULUS)) != 0
    )
    clean, toxic = (
        eligible.filter(col("label") == label).orderBy(id_hash).limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sampled = texts.join(broadcast(clean.union(toxic)), "doc_id")
    deduplicated = stored(
        sampled.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    )

    remaining_bytes, selected_ids = max_bytes, []
    sizes = deduplicated.groupBy(id_hash, "doc_id").agg(F.sum(octet_length("text")))
    for _, doc_id, size in sorted(sizes.collect()):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_ids.append(doc_id)
    ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    return deduplicated.join(broadcast(ids), "doc_id")


def fit_network(
    sample: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Train on the output of :func:`sample_training_data`. The result is independent of its partitioning."""
    table = sample.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train(table["text"].combine_chunks(), table["label"].to_numpy(), config)


def score_toxicity(
    docs: DataFrame, network: ConvNet, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``.

    The score is the probability that the whole text is toxic, assuming equal class priors.
    """
    score = apply_text_udf(
        lambda texts: pa.array(network.probabilities(texts)), "double"
    )
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def calibrate_language_thresholds(
    labelled_scores: DataFrame,
    default: float = TOXICITY_THRESHOLD,
    min_texts: int = MIN_CALIBRATION_TEXTS,
) -> DataFrame:
    """Find the ``threshold`` that maximises F1 for each language, given ``lang``, ``score`` and ``label`` columns.

    Thresholds are searched in steps of 0.01. Ties go to the one closest to ``default``, then to the lower one.
    Languages with fewer than ``min_texts`` texts in either class are omitted.
    """
    bins = labelled_scores.groupBy("lang", floor(col("score") * 100).alias("bin")).agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    is_flagged = col("bin") >= col("cut")
    confusion_counts = (
        bins.withColumn("cut", explode(sequence(lit(1), lit(99))))
        .groupBy("lang", "cut")
        .agg(
            F.sum(when(is_flagged, col("toxic")).otherwise(0)).alias("hits"),
            F.sum(when(is_flagged, col("clean")).otherwise(0)).alias("false_alarms"),
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )
    f1 = 2 * col("hits") / (col("hits") + col("false_alarms") + col("toxic"))
    threshold = col("cut") / 100
    best_threshold = min_by(
        threshold, struct(-f1, F.abs(threshold - default), threshold)
    )
    return (
        confusion_counts.filter(least("toxic", "clean") >= max(min_texts, 1))
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    max_per_class: int = MAX_TEXTS_PER_CLASS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``), then score all ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns one row per input row: ``doc_id``, ``lang``, ``score``, ``predicted``, the language's ``threshold``, and
    ``flagged``, which is true for scores at or above that threshold. Other input columns are ignored.

    Null text is scored as an empty string, and duplicate rows get the same score. A null language forms its own group,
    and languages with too few labels fall back to ``TOXICITY_THRESHOLD``. Null labels are ignored; if either class is
    missing, all texts get the same score. Empty input yields no rows.
    """
    labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    sample = sample_training_data(docs, labels, max_per_class, max_bytes)
    scores = stored(
        score_toxicity(
            docs.select("doc_id", "lang", "text"), fit_network(sample, config)
        ).drop("text")
    )
    holdout_labels = labels.join(broadcast(sample.select("doc_id")), "doc_id", "anti")
    scores_with_thresholds = null_safe_join(
        scores,
        stored(calibrate_language_thresholds(scores.join(holdout_labels, "doc_id"))),
        ["lang"],
    )
    threshold = coalesce("threshold", lit(TOXICITY_THRESHOLD))
    return scores_with_thresholds.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )
