"""Training corpus pipeline: quality filtering, document and substring deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. Its result is materialized as Parquet in the shared directory and read
back, so an executor failure recomputes at most one stage; its input and intermediate tables are then released.
Every stage processes the full text of each document, without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size, struct, when

from tallyward.llm.decontamination import flag_leaks
from tallyward.llm.frames import stored, configure_arrow_batch_size
from tallyward.llm.jaccard_join import drop_near_duplicates
from tallyward.llm.jobs import quality_model, read_table, load_default_tokenizer
from tallyward.llm.quality_classifier import score_quality
from tallyward.llm.repeats import remove_repeats
from tallyward.storage.scratch import ScratchScope, release


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the input columns in a ``document`` struct to avoid name collisions."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )


def _unwrap_documents(df: DataFrame) -> DataFrame:
    return df.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text, duplicate rows get the same prediction, and the threshold is inclusive.
    """
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _unwrap_documents(
        score_quality(_wrap_documents(docs), model).filter("predicted = 1")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Rows with no words or a null id are not clustered and are always kept.
    """
    return _unwrap_documents(drop_near_duplicates(_wrap_documents(docs)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of at least 200 bytes and update ``n_chars``.

    A document is dropped if the removal leaves only whitespace, as happens with duplicate rows. Documents with no
    duplicated substrings, including those with null or empty text, pass through unchanged.
    """
    is_unchanged = col("n_removed") == 0
    deduped_df = remove_repeats(_wrap_documents(docs)).filter(
        is_unchanged | col("kept_text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        new_length = length("kept_text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(new_length)
        deduped_df = deduped_df.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    return _unwrap_documents(
        deduped_df.withColumn(
            "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    flagged_df = flag_leaks(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_documents(flagged_df.filter("not contaminated"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded_sha256`` (hash of the decoded text).

    Null or empty text yields no tokens. Duplicate rows are preserved.
    """
    encoded_df = load_default_tokenizer(spark).encode(
        _wrap_documents(docs), round_trip=True
    )
    n_tokens = size("token_ids").cast("long")
    checksum = sha2("decoded_text", 256)
    return encoded_df.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        checksum.alias("decoded_sha256"),
    )


# Every stage except the last preserves its input columns, regardless of their names. Empty input yields empty output.
STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with ScratchScope() as scratch:
            result = stage(spark, docs, sf_dir)
        previous_docs, docs = docs, stored(result)
        scratch.release()
        release(previous_docs)
    return docs
