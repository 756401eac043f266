"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.sources.scratch import create_local_dataframe, materialize

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "no\u00a0break\u2003here\x1c\x85",
    "Ünïcödé 青磁 🙂 ÉÉ éé",
    "nul\x00byte  and   gaps \n",
    "x" * 5000,
]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    word bits row count kept score cell probability selected topic n_tokens text_sha256 preference token_ids decoded
    bucket tile start end position component expected_grade grade file offset length
""".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"e{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return materialize(
        create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_sample_texts(sf_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{sf_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))
