"""Whitespace-insensitive exact deduplication with a two-pass Bloom filter, using only built-in functions.

The first pass inserts each text's hash into a Bloom filter and keeps the bits set more than once. The second probes
those bits for every row. Non-matching rows are unique and bypass the shuffle; only duplicate candidates are shuffled
and compared by SHA-256. Candidates are pre-aggregated, so large duplicate groups do not cause task skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.bloom import FILTER_WORDS, build_duplicate_filter, split_by_filter
from tillscope.llm.frames import stage
from tillscope.operators.joins import with_group_totals
from tillscope.operators.layout import evaluate_once

WHITE_SPACE = " \t\n\v\f\r"


def find_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (ignoring whitespace) for each row of ``docs``.

    Each duplicate group keeps the longest original text, breaking ties by smallest id with nulls last. Null, empty and
    blank texts form one group. Texts are hashed in full regardless of length. Identical rows each count toward the
    group size, and only one is kept. Other columns are ignored, and empty input produces empty output.
    """
    columns = _digest().alias("text_sha256"), _dedup_sort_key().alias("preference")
    digests = stage(
        docs.select("doc_id", *columns, F.monotonically_increasing_id().alias("row"))
    )
    candidates_df, unique_df = _split_duplicate_candidates(
        digests, digests.count(), filter_words
    )
    aggregates = {
        "keeper": F.min(F.struct("preference", "row")),
        "group_size": F.count("*"),
    }
    flagged_df = with_group_totals(
        candidates_df, ["text_sha256"], aggregates, spread_by="row"
    ).selectExpr(
        "doc_id",
        "keeper.preference.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
    )
    return flagged_df.union(
        unique_df.selectExpr("doc_id", "doc_id AS keep_id", "1L", "true", "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all input columns regardless of name."""
    packed_df = docs.select(
        F.struct("*").alias("row"), "text", _dedup_sort_key().alias("preference")
    )
    hashed_df = evaluate_once(packed_df, text_sha256=_digest())
    candidates_df, unique_df = _split_duplicate_candidates(
        hashed_df, docs.count(), filter_words
    )
    deduplicated_df = candidates_df.groupBy("text_sha256").agg(
        F.min_by("row", "preference").alias("row")
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def _split_duplicate_candidates(
    df: DataFrame, n_rows: int, filter_words: int
) -> tuple[DataFrame, DataFrame]:
    key = F.xxhash64("text_sha256")
    return split_by_filter(
        df,
        key,
        stage(build_duplicate_filter(df, key, n_rows, filter_words)),
        filter_words,
    )


def _digest() -> Column:
    # replace() operates directly on UTF-8 bytes; a regex would decode and re-encode every text.
    return F.sha2(
        reduce(F.replace, map(F.lit, WHITE_SPACE), F.coalesce("text", F.lit(""))), 256
    )


def _dedup_sort_key() -> Column:
    """Return a sort key that puts the row to keep first: longest text, then smallest id with nulls last."""
    negated_length = -F.coalesce(F.length("text"), F.lit(0))
    return F.struct(
        negated_length.alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
    )
