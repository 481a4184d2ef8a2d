from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, substring_index
from tokenizers import Tokenizer

from tallyward.llm import jobs
from tallyward.llm.token_files import count_tokens, write_token_files
from tests.llm.brute_force import split_documents
from tests.llm.samples import prose
from tests.support.compare import rows_of

EOS_TOKEN_ID = 0x0101
FILES = {
    "plain": [5, 6, EOS_TOKEN_ID, 7, EOS_TOKEN_ID],
    "empty documents": [EOS_TOKEN_ID, EOS_TOKEN_ID, 5, EOS_TOKEN_ID, EOS_TOKEN_ID],
    "unterminated": [5, EOS_TOKEN_ID, 6, 7, 8, 9, 10, 11, 12],
    "no separator": [5] * 70,
    "separator bytes across tokens": [0x0100, 0x0001, EOS_TOKEN_ID],
    "long": [5] * 500
    + [EOS_TOKEN_ID]
    + random.Random(0).choices([5, EOS_TOKEN_ID], [9, 1], k=400),
    "empty": [],
}


def count_tokens_by_file(spark, folder, **options):
    return count_tokens(spark, str(folder), EOS_TOKEN_ID, **options).withColumn(
        "file", substring_index("path", "/", -1)
    )


@pytest.mark.parametrize(
    "options",
    [{"dtype": "<u2", "block_tokens": 4, "segment_blocks": 3}, {"dtype": ">u4"}],
)
def test_counts_documents_spanning_block_boundaries(spark, tmp_path, options):
    for name, tokens in FILES.items():
        np.array(tokens, options["dtype"]).tofile(tmp_path / name)
    expected = [
        (name, doc_no, *document)
        for name, tokens in FILES.items()
        for doc_no, document in enumerate(split_documents(tokens, EOS_TOKEN_ID))
    ]
    actual = rows_of(
        count_tokens_by_file(spark, tmp_path, **options),
        "file",
        "doc_no",
        "start",
        "n_tokens",
        "terminated",
    )
    assert actual == sorted(expected)


def test_token_files_round_trip(spark, tmp_path):
    token_ids = [[5, 6], None, [], [7] * 3000, [7] * 3000, [8, EOS_TOKEN_ID, 9, 9], [5]]
    table = pa.table(
        {
            "doc_id": [0, 1, 2, 3, 3, 4, None],
            "token_ids": token_ids,
            "file": ["mine"] * 7,
        }
    )
    manifest_df = write_token_files(
        spark.createDataFrame(table), str(tmp_path / "tokens"), EOS_TOKEN_ID
    )
    (tmp_path / "tokens" / ".draft-of-a-lost-task.bin").write_bytes(b"\0")
    joined_df = count_tokens_by_file(
        spark, tmp_path / "tokens", block_tokens=1000
    ).join(manifest_df, ["file", "doc_no"], "full")
    expected = [(None, 1), (0, 2), (1, 0), (2, 0), (3, 3000), (3, 3000), (4, 1), (4, 2)]
    assert rows_of(joined_df, "doc_id", "n_tokens") == expected


def test_empty_input_writes_empty_directory(spark, tmp_path):
    empty_df = spark.range(0).select(
        col("id").alias("doc_id"), array(lit(1)).alias("token_ids")
    )
    assert (
        write_token_files(empty_df, str(tmp_path / "tokens"), EOS_TOKEN_ID).count() == 0
    )
    assert count_tokens_by_file(spark, tmp_path / "tokens").count() == 0


def test_truncated_token_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="cut.bin ends in the middle"):
        count_tokens_by_file(spark, tmp_path)


def test_job_counts_per_document_match_reference_tokenizer(spark, tmp_path):
    texts = [
        None,
        "",
        prose(1, 40),
        f"before {jobs.END_OF_TEXT} after",
        jobs.END_OF_TEXT.join([prose(2, 4000)] * 3),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = True
    expected_counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert rows_of(
        jobs.flat_token_counts(spark, str(tmp_path)), "doc_id", "n_tokens"
    ) == list(enumerate(expected_counts))
