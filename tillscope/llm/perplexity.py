"""Score texts with a bigram model that is too large to broadcast.

The texts are converted to an inverted index from context to next tokens, and Spark sorts its posting lists after the
model rows of the same shard. Tasks stream through them and aggregate by document. On a large corpus each task sees few
tokens per document, so the partial sums are packed by document block for the next shuffle, not sent as individual rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.batches import map_texts, iter_slices
from tillscope.llm.bigrams import (
    SHARD_SCHEMA,
    SLICE_BYTES,
    Vocabulary,
    group_by_context,
    pack_shards,
    tokenize,
    unpack_shards,
)
from tillscope.llm.frames import deduplicate_by_key, stage
from tillscope.llm.hashing import combine, mix64
from tillscope.llm.ragged import (
    parent_indices,
    run_offsets,
    unpack_vectors,
    pack_vectors,
)
from tillscope.operators.layout import repartition_if_small
from tillscope.sources.scratch import stage_scope

# Additive smoothing for the unigram baseline, applied to every count including that of the unknown word.
BASELINE_SMOOTHING = 0.5
# Hot shards, which serve over 1 / SHARES of the tokens, are replicated across tasks. There are at most SHARES of them.
SHARES = 4096
MIN_SHARE_TOKENS = 1 << 18
ROWS_PER_PARTIAL_SUM = 1 << 21
BLOCK_DOCUMENTS = 1024

_SUM_DTYPES = {
    "doc_id": np.int64,
    "n_tokens": np.int32,
    "n_known": np.int32,
    "base_score": np.float64,
    "score": np.float64,
}
_SUM_COLUMNS = list(_SUM_DTYPES)[1:]


@dataclass(frozen=True)
class BigramModel:
    """A bigram model in back-off form: log10 P(w | u) = log10 backoff(u) + log10 P_root(w) + gain(u, w).

    ``table`` has one row per ``context`` and ``part``, with the context's ``count`` and the number of training tokens
    in the part (``size``). Each token occurs once as a context and once as a next token, so its ``weight`` combines the
    first two terms. ``words`` holds the low 32 bits of the next tokens seen in training, enough to distinguish the few
    thousand in one part, and ``gains`` holds their third term. ``unknown`` is the root probability of an
    out-of-vocabulary word.
    """

    table: DataFrame
    vocabulary: Vocabulary
    unknown: float


def score_texts(docs: DataFrame, model: BigramModel, passes: int = 2) -> DataFrame:
    """Return one row per document: doc_id, n_tokens, n_known, base_score, score and perplexity.

    ``score`` is the model's log10 probability of the text, including its end token, and ``base_score`` is the same
    under a unigram baseline. ``n_known`` counts the tokens seen in training. Contexts are shuffled in ``passes``
    sequential passes; more passes use less disk but reread the texts more often.

    A null text is treated as empty and has only the end token. Rows with a null id are dropped; duplicate ids are
    resolved by keeping the greatest text. Other columns are ignored, and empty input gives an empty result.
    """
    vocabulary = model.vocabulary
    parts = vocabulary.share_parts()
    baseline_total = vocabulary.n_tokens + BASELINE_SMOOTHING * (vocabulary.n_words + 1)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    totals = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    with stage_scope() as retain:
        docs = deduplicate_by_key(docs.select("doc_id", "text"))
        score_partition = partial(
            _score_by_block,
            baseline_total,
            math.log10(model.unknown),
            docs.count() // BLOCK_DOCUMENTS + 1,
        )
        docs = repartition_if_small(docs, "doc_id")
        table = model.table.withColumn("shard", vocabulary.shard())
        n_salts = (
            F.sum("size") / max(vocabulary.n_tokens / SHARES, MIN_SHARE_TOKENS)
        ).cast("int") + 1
        hot_shards = F.broadcast(
            stage(table.groupBy("shard").agg(n_salts.alias("ways")).filter("ways > 1"))
        )
        replicated_model = table.join(hot_shards, "shard", "left").selectExpr(
            "*", "explode(sequence(0, nvl(ways, 1) - 1)) AS salt"
        )
        partial_sums = []
        for pass_index in range(passes):
            build_index = partial(
                _build_inverted_index, parts, vocabulary.n_shards, pass_index, passes
            )
            postings = map_texts(
                docs,
                build_index,
                f"{SHARD_SCHEMA}, words binary, docs binary",
                SLICE_BYTES,
            )
            salted = postings.join(hot_shards, "shard", "left").selectExpr(
                "*", "nvl(pmod(hash(docs), ways), 0) AS salt"
            )
            rows = replicated_model.filter(
                F.pmod("context", F.lit(passes)) == pass_index
            ).unionByName(salted, True)
            model_first_key = F.expr("2 * shard + int(count IS NULL)")
            sorted_rows = (
                rows.drop("size", "ways")
                .repartition("shard", "salt")
                .sortWithinPartitions(model_first_key)
            )
            blocks = sorted_rows.mapInArrow(
                score_partition,
                "block long, " + ", ".join(f"{name} binary" for name in _SUM_DTYPES),
            )
            partial_sums.append(
                stage(blocks.repartition("block").mapInArrow(_sum_blocks, schema))
            )
        scores = retain(
            stage(reduce(DataFrame.union, partial_sums).groupBy("doc_id").agg(*totals))
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _build_inverted_index(
    parts: Broadcast, n_shards: int, number: int, passes: int, batch: pa.RecordBatch
) -> list:
    tokens, counts = tokenize(batch["text"])
    contexts = np.roll(tokens, 1)
    selected = np.flatnonzero(contexts % passes == number)
    words = tokens[selected]
    doc_ids = np.repeat(batch["doc_id"].to_numpy().astype(np.int64), counts)[selected]
    context, part, offsets, order = group_by_context(
        contexts[selected], words, np.arange(len(selected)), parts
    )
    return pack_shards(
        n_shards, context, part, offsets, words[order].astype(np.int32), doc_ids[order]
    )


def _score_by_block(
    baseline_total: float,
    unknown_weight: float,
    n_blocks: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_token_scores() -> Iterator[pa.RecordBatch]:
        last_shard = []
        for batch in (
            input_batch[chunk]
            for input_batch in batches
            for chunk in iter_slices(input_batch["words"])
        ):
            model = pa.concat_batches(
                [*last_shard, batch.filter(batch["count"].is_valid())]
            )
            last_shard = [model.filter(pc.equal(model["shard"], batch["shard"][-1]))]
            yield _score_tokens(
                baseline_total,
                unknown_weight,
                model,
                batch.filter(batch["count"].is_null()),
            )

    for sums in _sum_by_document(iter_token_scores()):
        blocks = (mix64(sums["doc_id"].to_numpy()) % n_blocks).astype(np.int64)
        order = np.argsort(blocks)
        offsets = run_offsets(blocks[order])
        columns = {
            name: pack_vectors(sums[name].to_numpy()[order].astype(dtype), offsets)
            for name, dtype in _SUM_DTYPES.items()
        }
        yield pa.record_batch({"block": blocks[order[offsets[:-1]]], **columns})


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacked = (
        {
            name: unpack_vectors(batch[name], dtype)[0]
            for name, dtype in _SUM_DTYPES.items()
        }
        for batch in batches
    )
    return (
        batch
        for sums in _sum_by_document(map(pa.record_batch, unpacked))
        for batch in sums.to_batches()
    )


def _sum_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of per-document partial sums, each aggregating about ``ROWS_PER_PARTIAL_SUM`` rows."""
    for first_batch in batches:
        buffered, n_rows = [first_batch], len(first_batch)
        while (
            n_rows < ROWS_PER_PARTIAL_SUM and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            n_rows += len(batch)
        groups = pa.Table.from_batches(buffered).group_by("doc_id", use_threads=False)
        yield groups.aggregate([(name, "sum") for name in _SUM_COLUMNS]).rename_columns(
            list(_SUM_DTYPES)
        )


def _score_tokens(
    baseline_total: float,
    unknown_weight: float,
    model: pa.RecordBatch,
    postings: pa.RecordBatch,
) -> pa.RecordBatch:
    """Return one row per token. Contexts and bigrams missing from ``model`` get index -1, the appended default value."""
    context, part, offsets = unpack_shards(postings)
    model_keys = pa.array(
        combine(model["context"].to_numpy(), model["part"].to_numpy())
    )
    model_rows = (
        pc.index_in(combine(context, part), model_keys)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    (model_words, model_offsets), (words, _) = (
        unpack_vectors(batch["words"], np.uint32) for batch in (model, postings)
    )
    rows = parent_indices(offsets)
    bigram_indices = pc.index_in(
        model_rows[rows] << 32 | words,
        pa.array(parent_indices(model_offsets) << 32 | model_words),
    ).fill_null(-1)
    gains = np.append(unpack_vectors(model["gains"], np.float32)[0], 0.0)[
        bigram_indices.to_numpy()
    ]
    counts = np.append(model["count"].to_numpy(), 0)[model_rows]
    return pa.record_batch(
        {
            "doc_id": unpack_vectors(postings["docs"])[0],
            "n_tokens": np.ones(len(rows), np.int8),
            "n_known": (counts > 0).astype(np.int8)[rows],
            "base_score": np.log10((counts + BASELINE_SMOOTHING) / baseline_total)[
                rows
            ],
            "score": np.append(model["weight"].to_numpy(), unknown_weight)[model_rows][
                rows
            ]
            + gains,
        }
    )
