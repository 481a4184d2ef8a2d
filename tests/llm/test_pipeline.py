from __future__ import annotations

import hashlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyward.llm.frames import stored
from tallyward.llm.quality_classifier import ACCEPT_THRESHOLD
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    collect_sorted,
    junk,
    prose,
)

PASSAGE, ITEM = prose(900, 70), prose(901, 25)
SEEDED_DOCS = {
    100: junk(100, 120),
    101: prose(1, 100),
    102: replace_random_words(prose(2, 100), 0, 1),
    103: f"{prose(103, 90)} <{PASSAGE}> {prose(203, 40)}",
    104: f"{prose(104, 90)} [{PASSAGE}] {prose(204, 40)}",
    105: PASSAGE,
    106: f"{prose(106, 90)} {ITEM}",
    107: None,
    108: "",
    109: prose(109, 20_000),
    None: prose(110, 100),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(seed, (junk if seed >= 40 else prose)(seed, 100)) for seed in range(60)]
    doc_ids, texts = zip(*rows, rows[3], *SEEDED_DOCS.items())
    conflicting_columns = dict.fromkeys(
        ["score", "document", "n_removed", "contaminated", "a.b"],
        ["mine"] * len(doc_ids),
    )
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "n_chars": [len(text or "") or None for text in texts],
            **conflicting_columns,
        },
        "labels": {"doc_id": range(61), "quality": [1] * 40 + [0] * 20 + [None]},
        "benchmark": {"item_id": [0, 1], "text": [ITEM, None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, folder, monkeypatch):
    stage_dfs, stage_rows = [], []

    def spy_stored(df):
        stage_dfs.append(stored(df))
        stage_rows.append(collect_sorted(stage_dfs[-1]))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", spy_stored)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    encoded_rows = collect_sorted(corpus_pipeline.run(spark, folder))
    source_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert all(stage_df.dtypes == source_df.dtypes for stage_df in stage_dfs[:-1])
    assert {
        file.as_uri()
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    } == set(stage_dfs[-1].inputFiles())

    snapshots = [collect_sorted(source_df), *stage_rows[:-1]]
    ids_per_stage = [{row["doc_id"] for row in rows} for rows in snapshots]
    assert [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ] == [{*range(40, 60), 100}, {101, 102}, {105}, {106}]
    final_rows_by_id = {row["doc_id"]: row for row in snapshots[-1]}
    assert len(final_rows_by_id) == len(snapshots[-1])
    deduplicated_text = f"{prose(103, 90)} <> {prose(203, 40)}"
    assert (final_rows_by_id[103]["text"], final_rows_by_id[103]["n_chars"]) == (
        deduplicated_text,
        len(deduplicated_text),
    )
    assert all(
        row in snapshots[0]
        for doc_id, row in final_rows_by_id.items()
        if doc_id not in (103, 104)
    )
    checksums = [
        hashlib.sha256((row["text"] or "").encode()).hexdigest()
        for row in snapshots[-1]
    ]
    assert [row["decoded_sha256"] for row in encoded_rows] == checksums


def test_quality_threshold_is_inclusive(spark, folder, monkeypatch):
    model = SimpleNamespace(
        probabilities=lambda features: np.full(len(features), ACCEPT_THRESHOLD)
    )
    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda docs, labels: model)
    assert (
        corpus_pipeline.keep_good_documents(
            spark, make_documents_df(spark, ["any text"]), folder
        ).count()
        == 1
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert (
        stage(
            spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder
        ).count()
        == 0
    )
