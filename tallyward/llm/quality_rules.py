"""Filter documents by the likelihood ratio of their n-grams in trusted text versus the whole corpus.

Two multinomial models over hashed unigrams and bigrams are fitted, one on trusted texts and one on the whole corpus. A
document's score is the mean log-likelihood ratio of its n-grams. N-grams that are common in the corpus but rare in
trusted text, such as symbol spam or all-caps text, push the score far below zero regardless of document length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.words import (
    SPLIT_PUNCTUATION,
    TokenizedTexts,
    build_byte_class_table,
    apply_text_udf,
    iter_slices,
)

N_BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# In nats per n-gram. Ordinary text scores near 0 even in a clean corpus, so the threshold must be negative.
MIN_LOG_RATIO = -0.25

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL_BYTE_CLASSES = build_byte_class_table(0, {"#*$%&|<>": 1})
_SPACE_OR_CONTINUATION = bytes(
    chr(byte) in string.whitespace or 0x80 <= byte < 0xC0 for byte in range(256)
)


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram. Runs of punctuation count as tokens."""
    words = TokenizedTexts(texts, SPLIT_PUNCTUATION)
    bigram_starts, bigram_hashes = words.grams(2)
    buckets = (
        np.concatenate([words.hashes, bigram_hashes]) >> np.uint64(32)
    ) * np.uint64(n_buckets) >> np.uint64(32)
    return np.concatenate([words.owners, words.owners[bigram_starts]]), buckets.view(
        np.int64
    )


def _count_partition(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            counts += np.bincount(
                _hash_ngrams(texts, n_buckets)[1], minlength=n_buckets
            )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def count_ngrams(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count n-grams by hash bucket. Each task pre-aggregates its counts, so no word can become a hot key."""
    partials = docs.select("text").mapInArrow(
        partial(_count_partition, n_buckets=n_buckets), "bucket long, n long"
    )
    totals = partials.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    n_buckets: int = N_BUCKETS,
    prior: float = 5.0,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``trusted`` text to its probability in ``corpus``.

    ``prior`` is a pseudocount added to both the trusted count and the count expected from the corpus, so buckets with
    little evidence stay near 0. Without trusted text, all log ratios are 0.
    """
    corpus_counts = count_ngrams(corpus, n_buckets)
    trusted_counts = count_ngrams(trusted, n_buckets)
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + prior) / (expected_counts + prior))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_text_statistics(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    words = TokenizedTexts(texts)
    spans = zip(words.byte_bounds, words.byte_bounds[1:])
    text_indices, buckets = _hash_ngrams(texts, len(log_ratios))
    ngram_counts = np.bincount(text_indices, minlength=len(texts))
    columns = [
        words.counts,
        np.diff(words.byte_bounds) - words.count_bytes(_SPACE_OR_CONTINUATION),
        words.count_bytes(_SYMBOL_BYTE_CLASSES),
        np.array(
            [_count_duplicate_lines(words.data[start:end]) for start, end in spans],
            np.int64,
        ),
        words.count_repeated(3),
        np.bincount(text_indices, log_ratios[buckets], len(texts))
        / np.maximum(ngram_counts, 1),
    ]
    return pa.StructArray.from_arrays(columns, [*STATISTICS, "log_ratio"])


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Evaluate the quality rules on every document, deterministically and without a shuffle. Adds these columns:

    - ``n_words``, the number of words split on ASCII whitespace, and ``word_chars``, their total code points;
    - ``n_symbols``, the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words in trigrams that occur more than once in the text;
    - ``base_failed``, true if there are too few words or too many repeated words;
    - ``log_ratio``, the score, and ``kept``, true if the base rules pass and the score is at least ``min_log_ratio``.

    Null and empty texts get counts and a score of 0 and fail the minimum word count. Duplicate rows get identical
    results. Existing columns with these names are overwritten and all others pass through. Empty input produces empty
    output.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    stats = apply_text_udf(
        partial(_compute_text_statistics, log_ratios=log_ratios),
        f"struct<{fields}, log_ratio: double>",
    )
    base_failed = (stats.n_words < min_words) | (
        100 * stats.n_repeat_words > max_repeat_percent * stats.n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (stats.log_ratio >= min_log_ratio),
    }
    return docs.withColumns(
        {
            **{name: stats[name] for name in STATISTICS},
            **flags,
            "log_ratio": stats.log_ratio,
        }
    )
