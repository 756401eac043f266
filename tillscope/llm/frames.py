"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.bloom import (
    FILTER_WORDS,
    KEYS_PER_WORD,
    build_filter,
    split_by_filter,
)
from tillscope.operators.joins import lookup
from tillscope.session import session_setting
from tillscope.sources.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files immediately, so only one step's are on disk at a time."""
    with session_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_by`` value for each key.

    Duplicate detection shuffles only the keys.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = non_null_df.groupBy(key).count().filter("count > 1").select(key)
    if not duplicate_keys.count():
        return non_null_df
    duplicate_keys = stage(duplicate_keys)
    max_row = F.max_by(F.struct("*"), F.struct(order_by)).alias("row")
    deduped_df = (
        bloom_join(non_null_df, duplicate_keys, "inner", key)
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return (
        bloom_join(non_null_df, duplicate_keys, "left_anti", key)
        .unionByName(deduped_df)
        .to(df.schema.toNullable())
    )


def bloom_join(
    docs: DataFrame, lookup_df: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join wide rows to a materialized lookup table with unique keys (inner, left or left_anti).

    A bounded-size Bloom filter on the join key lets rows that cannot match bypass the shuffle.
    """
    key_hash = F.xxhash64(F.col(key).cast("long"))
    n_words = min(lookup_df.count() // KEYS_PER_WORD + 1, FILTER_WORDS)
    candidates_df, unmatched_df = split_by_filter(
        docs, key_hash, build_filter(lookup_df, key_hash, n_words), n_words
    )
    joined_df = candidates_df.join(lookup_df, key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def with_tiles(
    df: DataFrame, spread_by: str, tile_size: int, weight: Column | int = 1
) -> DataFrame:
    """Split each ``bucket`` into tiles so that every pair of ``probe`` and non-probe rows shares exactly one ``tile``.

    Each side of a tile has a total ``weight`` of about ``tile_size``. A typical bucket fits in one tile; a skewed
    bucket becomes a grid of tiles, with each record replicated along one grid row or column.
    """
    is_probe, weight = F.col("probe"), F.lit(weight)
    width, height = (
        F.ceil(F.sum(F.when(side, weight)) / tile_size)
        for side in (is_probe, ~is_probe)
    )
    grids = (
        df.groupBy("bucket")
        .agg(width.alias("across"), height.alias("down"))
        .filter("greatest(across, down) > 1")
    )
    joined_df = lookup(df, stage(grids), "bucket", "left", spread_by=spread_by).fillna(
        1, ["across", "down"]
    )
    salt = F.pmod(F.xxhash64(spread_by), F.expr("if(probe, across, down)"))
    replicated_df = joined_df.withColumn(
        "other", F.explode(F.expr("sequence(0, if(probe, down, across) - 1)"))
    )
    tile = F.when(is_probe, F.xxhash64("bucket", salt, "other")).otherwise(
        F.xxhash64("bucket", "other", salt)
    )
    return replicated_df.select(tile.alias("tile"), *df.drop("bucket").columns)
