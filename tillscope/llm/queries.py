"""Queries that run each corpus operator over a full table, read from ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import recipe
from tillscope.llm.exact_dedup import find_exact_duplicates
from tillscope.llm.frames import read_table, stage
from tillscope.llm.minhash import MinHash
from tillscope.llm.mixing import rake, with_sample_flag
from tillscope.llm.near_dedup import find_near_duplicates
from tillscope.llm.neighbours import nearest_neighbours
from tillscope.llm.perplexity import score_texts
from tillscope.llm.pitman_yor import fit_pitman_yor
from tillscope.llm.pretokens import tokenizer_file
from tillscope.llm.substring_dedup import remove_duplicate_substrings
from tillscope.llm.token_counts import with_token_counts
from tillscope.operators.layout import repartition_if_small


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with a word-bigram Jaccard similarity of at least 0.8, and keep the first in each cluster."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words, and return the SHA-256 of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=20
    )
    summary_cols = F.sha2("kept_text", 256).alias("kept_sha256"), F.size(
        "repeats"
    ).alias("n_repeats")
    return deduplicated.select("doc_id", "n_words", "n_removed", *summary_cols)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, and report recall against brute force."""
    vectors = read_table(spark, folder, "embeddings")
    result = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
    return result.neighbours.withColumn("measured_recall", F.lit(result.recall))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents with a model trained on the labels, keeping those likely to be high-quality and non-toxic."""
    docs = _read_texts(spark, folder)
    return recipe.train_quality_model(docs, folder).grade(docs).drop("text")


def token_counts(
    spark: SparkSession, folder: str, limit: int = 512, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``limit`` tokens."""
    counts = with_token_counts(
        _read_texts(spark, folder),
        tokenizer_file(recipe.COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and keep the longest in each group."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a Pitman-Yor model trained on an 80% split, alongside a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = fit_pitman_yor(docs.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token IDs and the decoded text."""
    round_tripped = recipe.load_codec(spark, tokenizer_dir).round_trip(
        _read_texts(spark, folder)
    )
    return round_tripped.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample half of the tokens, downweighting large sources, languages and topics. Return one row per document."""
    profile = stage(recipe.build_mix_profile(read_table(spark, folder, "documents")))
    cells = rake(profile, recipe.MIX_TARGETS, recipe.MIX_TOKEN_SHARE)
    return with_sample_flag(
        profile, [F.col(name) for name in recipe.MIX_TARGETS], cells
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )
