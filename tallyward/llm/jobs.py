"""Jobs that run each operator with its default settings over the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html) as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    lit,
    sha2,
    size,
    substring_index,
    to_json,
)

from tallyward.llm.bpe import BytePairTokenizer
from tallyward.llm.chunked_bpe import RankTokenizer
from tallyward.llm.collocations import mine_collocations
from tallyward.llm.decontamination import flag_leaks
from tallyward.llm.frames import (
    get_valid_labels,
    get_labelled_texts,
    configure_arrow_batch_size,
)
from tallyward.llm.html_examples import generate_example_pages
from tallyward.llm.html_extraction import extract_main_text, fit_block_tree
from tallyward.llm.jaccard_join import JaccardJoin
from tallyward.llm.lexical_search import search
from tallyward.llm.quality_classifier import (
    Discriminant,
    feature_column,
    fit_discriminant,
    score_quality,
)
from tallyward.llm.quality_rules import STATISTICS, apply_quality_rules, fit_log_ratios
from tallyward.llm.repeats import remove_repeats
from tallyward.llm.token_files import count_tokens, write_token_files
from tallyward.llm.toxicity import classify_toxicity
from tallyward.llm.warc import archive_pages, list_captures
from tallyward.operators.reshape import union_all
from tallyward.storage.scratch import create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Labels excluded from training and reserved for evaluation, as (number of folds, held-out fold).
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (4, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None, **options
) -> BytePairTokenizer:
    """Load the 50k byte-level tokenizer from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return BytePairTokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        **options,
    )


def held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold).alias(
        "held_out"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit the quality discriminant on all labelled documents outside the held-out fold."""
    train_labels = get_valid_labels(labels.filter(~held_out(*QUALITY_FOLD)), "quality")
    return fit_discriminant(get_labelled_texts(docs, train_labels, feature_column()))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    flagged = flag_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    counts = size("item_ids").alias("n_items"), size("short_item_ids").alias(
        "n_short_items"
    )
    return flagged.select(
        "doc_id", "contaminated", "matched_words", "reparameterised", *counts
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_block_tree(generate_example_pages(spark)),
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both the global and the per-language threshold."""
    labels = get_valid_labels(
        read_table(spark, data_dir, "labels").filter(~held_out(*TOXICITY_FOLD)), "toxic"
    )
    classified = classify_toxicity(read_table(spark, data_dir, "documents"), labels)
    return classified.select(
        "doc_id", held_out(*TOXICITY_FOLD), "score", "predicted", "threshold", "flagged"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result. Documents labelled good are the reference corpus."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    reference_texts = get_labelled_texts(
        docs, get_valid_labels(labels, "quality").filter("label = 1")
    )
    evaluated = apply_quality_rules(docs, fit_log_ratios(docs, reference_texts))
    return evaluated.select("doc_id", *STATISTICS, "base_failed", "kept", "log_ratio")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document would be labelled good."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select("doc_id", held_out(*QUALITY_FOLD), "score", "predicted")


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated in the corpus, with a checksum of the remaining bytes."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    n_spans = size("spans").cast("long")
    checksum = sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        checksum.alias("kept_sha256"),
    )


def flat_token_counts(
    spark: SparkSession,
    data_dir: str,
    token_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as flat token files for training, and return each document's length and position in them.

    Lengths and offsets come from scanning the files; the writer's manifest only supplies the ids. A text containing
    the literal separator string stays one document, since that string is encoded as ordinary text.
    """
    tokenizer = load_default_tokenizer(spark, tokenizer_dir, special_tokens=False)
    token_dir, separator = (
        token_dir or create_scratch_dir(spark),
        tokenizer.special_ids[END_OF_TEXT],
    )
    # Write the long texts first, so that their shuffle space is released before most of the files are written.
    encoded_by_length = tokenizer.encode_by_length(
        read_table(spark, data_dir, "documents")
    )
    manifest = union_all(
        [
            write_token_files(encoded, token_dir, separator)
            for encoded in encoded_by_length
        ]
    )
    token_counts = count_tokens(spark, token_dir, separator).withColumn(
        "file", substring_index("path", "/", -1)
    )
    counts_with_ids = token_counts.join(manifest, ["file", "doc_no"], "left")
    return counts_with_ids.select(
        "doc_id", "n_tokens", "file", "doc_no", "start", "terminated"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near-duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the captures."""
    archive_dir = archive_dir or create_scratch_dir(spark)
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return list_captures(spark, archive_dir)


def _compute_checksums(encoded: DataFrame, decoded_column: str) -> DataFrame:
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2(decoded_column, 256).alias("decoded_sha256"),
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and its decoded text."""
    tokenizer = load_default_tokenizer(spark, tokenizer_dir)
    return _compute_checksums(
        tokenizer.encode(read_table(spark, data_dir, "documents"), round_trip=True),
        "decoded_text",
    )


def multilingual_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like :func:`token_checksums`, but using the rank-based tokenizer with the multilingual vocabulary."""
    tokenizer = RankTokenizer(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    return _compute_checksums(
        tokenizer.encode(read_table(spark, data_dir, "documents"), round_trip=True),
        "decoded_bytes",
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked documents for each benchmark item by lexical search."""
    return search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most strongly associated collocations for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
