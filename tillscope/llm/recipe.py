"""Configuration shared by the corpus queries and the pipeline: label-to-grade mapping, data mix and tokenizers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.byte_bpe import BytePairCodec
from tillscope.llm.frames import read_table
from tillscope.llm.mixing import keyword_topic, word_count
from tillscope.llm.pretokens import tokenizer_file
from tillscope.llm.quality import QualityModel, fit_quality_model

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

# A category's target share is proportional to its corpus share raised to this exponent, downweighting large categories.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
MIX_TOKEN_SHARE = 0.5


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on the ``labels`` table in ``folder``.

    Grades range from 0 to 2: one point for quality and one for being non-toxic. Labels with a null in either column
    are ignored.
    """
    ratings = read_table(docs.sparkSession, folder, "labels").selectExpr(
        "doc_id", "quality + 1 - toxic AS grade"
    )
    return fit_quality_model(docs, ratings, n_grades=3)


def mix_categories() -> list[Column]:
    """Return the category column for each dimension of ``MIX_TARGETS``."""
    return [F.col("source"), F.col("lang"), keyword_topic().alias("topic")]


def build_mix_profile(docs: DataFrame) -> DataFrame:
    """Select the per-document categories and token count used for raking. Tokens are counted as words."""
    return docs.select("doc_id", *mix_categories(), word_count().alias("n_tokens"))


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BytePairCodec:
    return BytePairCodec(spark, tokenizer_file(ENCODING_RANKS, tokenizer_dir))
