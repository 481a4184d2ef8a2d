"""Synthetic text and small DataFrames for the corpus tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an el or".split()
_STOP_WORDS = "the of and to in a is that it was".split()


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences. Texts from different seeds share no long substring."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices(["", ".", ","], [17, 2, 1])[0]
        )
    return " ".join(words)


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    words = prose(seed, n_words).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:5] for _ in range(n_words // 5)),
    ][seed % 4]


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **extra
) -> DataFrame:
    """Build a documents DataFrame, numbered from 0 unless ``ids`` is given. Each ``extra`` column is a list or a constant."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: value if isinstance(value, list) else pa.repeat(value, len(texts))
        for name, value in extra.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts sorted by ``key``, nulls last."""
    return df.toArrow().sort_by(key).to_pylist()
