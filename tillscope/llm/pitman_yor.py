"""Fit a hierarchical Pitman-Yor bigram model (Teh, 2006) by Gibbs sampling, without pruning words or bigrams.

In Chinese restaurant process terms, each context word is a restaurant, the tokens that follow it are its customers, and
their word types are its dishes. Each table contributes one customer to a root restaurant shared by all contexts, whose
base distribution is uniform over the vocabulary plus one unknown word. With c customers, t tables, discount d and
strength s,

    P(w | u) = (c[u, w] - d t[u, w] + (s + d t[u]) P_root(w)) / (s + c[u])

and likewise for the root. Each sweep resamples all context table counts in parallel, conditioned on the previous sweep,
and then resamples the root. A singleton always has one table, so sweeps only process entries that occur at least twice.
Predictions are averaged over all pairs of context and root samples. All randomness is derived by hashing the words and
the seed, so the model is deterministic regardless of partitioning or executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.batches import make_batch_builder, iter_slices
from tillscope.llm.bigrams import (
    KEY,
    SLICE_BYTES,
    Vocabulary,
    count_bigrams,
    count_words,
    lookup_sorted,
    factorize,
    share,
)
from tillscope.llm.frames import stage
from tillscope.llm.hashing import combine
from tillscope.llm.perplexity import BigramModel
from tillscope.llm.ragged import (
    to_list_array,
    offsets_from_lengths,
    parent_indices,
    concat_ranges,
    sum_lists,
    unpack_vectors,
    pack_vectors,
)
from tillscope.llm.seating import PitmanYor
from tillscope.operators.layout import repartition_if_small
from tillscope.sources.scratch import discard, stage_scope


def fit_pitman_yor(
    docs: DataFrame,
    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0),
    root: PitmanYor = PitmanYor(discount=0.8, strength=10.0),
    burn_in: int = 2,
    samples: int = 2,
    max_frequent: int = 1 << 20,
    seed: int = 0,
) -> BigramModel:
    """Fit the model on the full ``text`` of every row, averaging ``samples`` sweeps after ``burn_in`` sweeps.

    Root probabilities are broadcast for at most ``max_frequent`` words and joined for the rest; this limit affects the
    query plan but not the model. Null text is treated as empty, i.e. a single boundary token. IDs and other columns
    are ignored, so duplicate rows are counted each time. With empty input, every token maps to the unknown word.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("burn_in must not be negative, and samples must be at least 1")
    texts = repartition_if_small(docs.select("doc_id", "text"), "doc_id").drop("doc_id")
    vocabulary = count_words(texts, max_frequent)
    with stage_scope() as retain:
        bigrams = count_bigrams(texts, vocabulary)
        # Initialize with one table per customer.
        seating = bigrams.filter("length(words) > 0").selectExpr(
            *KEY, "words", "counts", "rare", "counts AS tables"
        )
        init_cols = dict.fromkeys(
            ("all_tables", "root_customers", "root_tables"), F.col("count")
        )
        init_words = vocabulary.words.withColumns(
            {**init_cols, "all_tables_sum": F.lit(0), "root_sum": F.lit(0.0)}
        )
        words, _, _ = _with_root_probability(
            init_words.filter("count > 1"), vocabulary, root
        )
        singleton_sum = unknown_sum = 0.0
        checkpoints = ()
        for sweep in range(burn_in + samples):
            key, weight = seed * (burn_in + samples) + sweep, int(sweep >= burn_in)
            seating = _reseat_contexts(
                seating, words, vocabulary, contexts, key, weight
            )
            root_seating = _reseat_root(seating, words, vocabulary, root, key)
            discard(*checkpoints)
            checkpoints = seating, root_seating
            words, singleton_prob, unknown_prob = _with_root_probability(
                root_seating, vocabulary, root
            )
            words = words.withColumns(
                {
                    f"{name}_sum": F.col(f"{name}_sum") + weight * F.col(name)
                    for name in ("all_tables", "root")
                }
            )
            singleton_sum, unknown_sum = (
                singleton_sum + weight * singleton_prob,
                unknown_sum + weight * unknown_prob,
            )

        singletons = vocabulary.words.filter("count = 1").select(
            "*", F.lit(samples), F.lit(singleton_sum)
        )
        sums = words.select("word", "count", "all_tables_sum", "root_sum").union(
            singletons
        )
        means = sums.selectExpr(
            "word",
            "count",
            f"all_tables_sum / {samples} AS all_tables",
            f"root_sum / {samples} AS root",
        )
        successors = bigrams.selectExpr(
            *KEY,
            "concat(words, singles) AS words",
            "concat(rare, rare_singles) AS rare",
        )
        # Left join to keep parts with no successors, since scoring may still need their context weight.
        rows = _with_word_state(successors, means, vocabulary, "left")
        rows = rows.join(
            seating.select(*KEY, "counts", "tables_sum").hint("shuffle_hash"),
            KEY,
            "left",
        ).drop("rare")
        schema = "context long, part int, count long, weight double, size long, words binary, gains binary"
        model_df = _map_restaurants(
            rows,
            means,
            vocabulary,
            partial(_build_model_rows, contexts, samples),
            schema,
        )
        return BigramModel(retain(model_df), vocabulary, unknown_sum / samples)


def _with_root_probability(
    words: DataFrame, vocabulary: Vocabulary, root: PitmanYor
) -> tuple[DataFrame, float, float]:
    """Add ``root`` and ``all_root_tables``; also return the root probabilities of a singleton and an unknown word."""
    totals = words.agg(F.sum("root_customers"), F.sum("root_tables")).first()
    n_customers, n_tables = ((total or 0) + vocabulary.n_singles for total in totals)
    base_mass = (root.strength + root.discount * n_tables) / (vocabulary.n_words + 1)

    def probability(customers: Column | int, tables: Column | int) -> Column | float:
        return (customers - root.discount * tables + base_mass) / (
            root.strength + n_customers
        )

    columns = {
        "root": probability(F.col("root_customers"), F.col("root_tables")),
        "all_root_tables": F.lit(n_tables),
    }
    return words.withColumns(columns), probability(1, 1), probability(0, 0)


def _reseat_contexts(
    seating: DataFrame,
    words: DataFrame,
    vocabulary: Vocabulary,
    prior: PitmanYor,
    key: int,
    weight: int,
) -> DataFrame:
    fields = "tables binary, tables_sum binary, sharing long, sharing_by_dish array<struct<word: long, as_dish: long>>"
    schema = f"context long, part int, words binary, counts binary, rare array<long>, {fields}"
    rows = _with_word_state(
        seating.drop("sharing", "sharing_by_dish"), words, vocabulary, "inner"
    )
    return _map_restaurants(
        rows, words, vocabulary, partial(_reseat, prior, key, weight), schema
    )


def _reseat_root(
    seating: DataFrame,
    words: DataFrame,
    vocabulary: Vocabulary,
    prior: PitmanYor,
    key: int,
) -> DataFrame:
    """Update each word's table counts as a context and as a dish, then resample its root table count.

    Table counts are derived by subtracting the customers who joined an existing table from the word count.
    """
    as_context = seating.filter("sharing > 0").selectExpr(
        "context AS word", "sharing AS as_context"
    )
    as_dish = seating.select(F.inline("sharing_by_dish"))
    role_cols = ["as_context", "as_dish"]
    combined = as_context.unionByName(as_dish, allowMissingColumns=True)
    sharing_counts = combined.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in role_cols)
    )
    word_state = words.join(sharing_counts.hint("shuffle_hash"), "word", "left").fillna(
        0, role_cols
    )
    word_state = word_state.withColumns(
        {
            "all_tables": F.expr("count - as_context"),
            "root_customers": F.expr("count - as_dish"),
        }
    )
    base_prob = 1 / (vocabulary.n_words + 1)

    @F.arrow_udf("long")
    def resample(
        word: pa.Array, customers: pa.Array, tables: pa.Array, all_tables: pa.Array
    ) -> pa.Array:
        counts = (column.to_numpy() for column in (customers, tables, all_tables))
        return pa.array(
            prior.draw_tables(
                *counts, np.full(len(word), base_prob), combine(~word.to_numpy(), key)
            )
        )

    sampled = word_state.withColumn(
        "root_tables",
        resample("word", "root_customers", "root_tables", "all_root_tables"),
    )
    return stage(sampled.drop(*role_cols, "root", "all_root_tables"))


def _with_word_state(
    restaurants: DataFrame, words: DataFrame, vocabulary: Vocabulary, how: str
) -> DataFrame:
    """Join ``words`` to ``restaurants`` on context and part, and add rare words' root probabilities as ``rare_roots``.

    Root probabilities of frequent words are broadcast instead, which keeps all hot keys out of these joins.
    """
    rare_words = words.filter(~vocabulary.is_frequent()).select("word", "root")
    rare = restaurants.select(*KEY, F.explode("rare").alias("word")).join(
        rare_words.hint("shuffle_hash"), "word"
    )
    rare_roots = (
        rare.repartition(*KEY)
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("word", "root")).alias("rare_roots"))
    )
    part = F.explode(F.sequence(F.lit(0), vocabulary.n_parts() - 1)).alias("part")
    contexts = words.select(
        F.col("word").alias("context"), part, "count", "all_tables", "root"
    ).hint("shuffle_hash")
    return contexts.join(restaurants, KEY, how).join(
        rare_roots.hint("shuffle_hash"), KEY, "left"
    )


def _map_restaurants(
    df: DataFrame,
    words: DataFrame,
    vocabulary: Vocabulary,
    batch_fn: Callable[[pa.RecordBatch, np.ndarray], list],
    schema: str,
) -> DataFrame:
    """Call ``batch_fn`` with each batch of ``_with_word_state`` output and the root probabilities of its words."""
    frequent_roots = share(
        words.filter(vocabulary.is_frequent()).select("word", "root")
    )
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["words"], SLICE_BYTES)
        ):
            yield build_batch(
                batch_fn(chunk, _root_probabilities(frequent_roots, chunk))
            )

    result = stage(df.mapInArrow(process_partition, schema))
    frequent_roots.destroy()
    return result


def _root_probabilities(frequent_roots: Broadcast, batch: pa.RecordBatch) -> np.ndarray:
    words = unpack_vectors(batch["words"])[0]
    roots = lookup_sorted(*frequent_roots.value, words, np.nan)
    rare_roots = batch["rare_roots"].flatten().sort(by="word").flatten()
    missing = np.isnan(roots)
    roots[missing] = lookup_sorted(
        *(column.to_numpy() for column in rare_roots), words[missing], np.nan
    )
    return roots


def _reseat(
    prior: PitmanYor, key: int, weight: int, batch: pa.RecordBatch, roots: np.ndarray
) -> list:
    (words, offsets), (counts, _), (tables, _) = (
        unpack_vectors(batch[name]) for name in ("words", "counts", "tables")
    )
    context, all_tables = (
        batch[name].to_numpy()[parent_indices(offsets)]
        for name in ("context", "all_tables")
    )
    tables = prior.draw_tables(
        counts, tables, all_tables, roots, combine(combine(context, ~key), words)
    )
    previous_sum = (
        unpack_vectors(batch["tables_sum"])[0]
        if "tables_sum" in batch.schema.names
        else 0
    )
    # Pre-aggregate customers who joined an existing table by dish, and store the batch totals in the first row.
    sharing = counts - tables
    dishes, codes = factorize(words[sharing > 0])
    by_dish = pa.StructArray.from_arrays(
        [dishes, np.bincount(codes, sharing[sharing > 0])], ["word", "as_dish"]
    )
    return [
        *batch.select([*KEY, "words", "counts", "rare"]).columns,
        pack_vectors(tables, offsets),
        pack_vectors(previous_sum + weight * tables, offsets),
        sum_lists(sharing, offsets),
        to_list_array(by_dish, np.sign(np.arange(len(offsets))) * len(by_dish)),
    ]


def _build_model_rows(
    prior: PitmanYor, samples: int, batch: pa.RecordBatch, roots: np.ndarray
) -> list:
    """Build ``BigramModel`` rows. In each row, words with ``counts`` come first; the rest are singleton bigrams."""
    (words, offsets), (repeat_counts, repeat_offsets) = unpack_vectors(
        batch["words"]
    ), unpack_vectors(batch["counts"])
    repeat_idx = concat_ranges(offsets[:-1], np.diff(repeat_offsets))
    counts = np.ones(len(words), np.int64)
    tables = np.ones(len(words))
    counts[repeat_idx], tables[repeat_idx] = (
        repeat_counts,
        unpack_vectors(batch["tables_sum"])[0] / samples,
    )
    backoff = prior.strength + prior.discount * batch["all_tables"].to_numpy()
    gains = np.log10(
        1
        + (counts - prior.discount * tables)
        / (backoff[parent_indices(offsets)] * roots)
    ).astype(np.float32)
    weight = np.log10(
        batch["root"].to_numpy()
        * backoff
        / (prior.strength + batch["count"].to_numpy())
    )
    successors = pack_vectors(words.astype(np.int32), offsets), pack_vectors(
        gains, offsets
    )
    return [
        *batch.select([*KEY, "count"]).columns,
        weight,
        np.diff(offsets_from_lengths(counts)[offsets]),
        *successors,
    ]
