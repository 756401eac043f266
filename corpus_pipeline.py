"""Convert raw documents to training token ids: quality filtering, exact and near deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All but the last return a subset of ``docs``, preserving extra columns regardless of their names.
All stages process untruncated text, treat null text as empty, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import recipe
from tillscope.llm.exact_dedup import drop_exact_duplicates
from tillscope.llm.frames import read_table, stage
from tillscope.llm.mixing import rake, sample_mix
from tillscope.llm.near_dedup import drop_near_duplicates
from tillscope.operators.layout import repartition_if_small
from tillscope.sources.scratch import discard, stage_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a predicted probability of at least 0.5 of being high quality and non-toxic.

    The classifier is trained on the labelled documents. It scores only the text, so null ids and duplicate rows get no
    special handling.
    """
    return recipe.train_quality_model(
        read_table(spark, sf_dir, "documents"), sf_dir
    ).select(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by five-word shingle Jaccard similarity >= 0.8.

    Texts with no words are all kept. Rows with a null id are dropped. For duplicate ids, the lexicographically largest
    text is used for comparison.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions.

    A null source or language is a separate category. Rows with the same id, including null, use the same random value.
    """
    cells = rake(
        recipe.build_mix_profile(docs), recipe.MIX_TARGETS, recipe.MIX_TOKEN_SHARE
    )
    return sample_mix(docs, recipe.mix_categories(), cells)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, lang, source, token_ids, n_tokens and round_trip (ids decode to the text)."""
    encoded_df = recipe.load_codec(spark).round_trip(
        repartition_if_small(docs.select("doc_id", "lang", "source", "text"), "doc_id")
    )
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        n_tokens,
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        with stage_scope() as retain:
            result = retain(stage(stage_fn(spark, docs, sf_dir)))
        discard(docs)
        docs = result
    return docs
