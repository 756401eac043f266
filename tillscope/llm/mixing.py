"""Sample a corpus to target token proportions with iterative proportional fitting (raking), using only built-ins.

Documents are grouped into cells, one per combination of categories such as source, language and topic. Raking scales
the cells' token weights to match each dimension's targets in turn, until all targets are met. A cell's final weight
divided by its token count is the sampling probability of its documents. Sampling is without replacement, so
probabilities are capped at 1, and other cells in the same categories make up the shortfall where possible.

Only per-cell aggregates are shuffled, so a source that holds a third of the corpus causes no skew.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.frames import stage
from tillscope.operators.joins import lookup, with_group_totals
from tillscope.operators.layout import evaluate_once, fits_broadcast
from tillscope.operators.sampling import uniform
from tillscope.sources.scratch import stage_scope

# Default keywords that ``keyword_topic`` uses to classify a text.
TOPIC_KEYWORDS = {
    "legal": ("License", "licensed", "Copyright"),
    "technical": ("://", "=", "{"),
    "contact": ("@",),
}
SWEEPS_PER_JOB = 4
# Caps the scaling factor of a cell that has too few tokens to meet its targets.
MAX_FACTOR = 1e6

# A dimension's target: either per-category weights or an exponent applied to each category's token count (1 preserves
# the proportions, 0 makes them uniform). Weights are normalised to sum to 1; categories without one are not sampled.
Target = Mapping[str, float] | float

_log = logging.getLogger(__name__)


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def keyword_topic(
    text_col: str = "text", topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first of ``topics`` with a keyword in the text, or "general" if none matches or the text is null."""
    matches = (
        F.when(reduce(or_, map(F.col(text_col).contains, keywords)), topic)
        for topic, keywords in topics.items()
    )
    return F.coalesce(*matches, F.lit("general"))


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_fraction: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 48,
) -> DataFrame:
    """Compute the per-cell sampling ``probability`` that keeps ``token_fraction`` of all tokens in the target mix.

    ``docs`` must have ``n_tokens`` and a column for each key of ``targets``. In the result, ``cell`` is the array of
    categories in that order and ``tokens`` is its token count. Null categories become empty strings and null token
    counts become 0. If the targets are infeasible, fitting runs until the probabilities converge or ``max_sweeps`` is
    reached, then logs a warning. Other columns are ignored, duplicate rows all count, and empty input gives no cells.
    """
    if not 0 < token_fraction <= 1:
        raise ValueError("token_share must lie above 0 and be at most 1")
    with stage_scope() as retain:
        tokens = F.sum(F.coalesce("n_tokens", F.lit(0))).alias("tokens")
        cells = stage(
            docs.groupBy(
                _cell_key([F.col(name) for name in targets]).alias("cell")
            ).agg(tokens)
        )
        is_small = fits_broadcast(cells)
        token_budget = token_fraction * (cells.agg(F.sum("tokens")).first()[0] or 0)
        for dim, target in enumerate(targets.values()):
            cells = _with_token_target(cells, dim, target, token_budget, is_small)
        cells = cells.withColumn("factor", F.lit(float(token_fraction)))
        probability = F.least("factor", F.lit(1.0))
        for _ in range(0, max(max_sweeps, 1), SWEEPS_PER_JOB):
            cells = cells.withColumn("before", probability)
            for dim in list(range(len(targets))) * SWEEPS_PER_JOB:
                cells = _with_group_total(
                    cells, [f"category_{dim}"], probability * F.col("tokens"), is_small
                )
                ratio = F.coalesce(F.try_divide(f"goal_{dim}", "total"), F.lit(1.0))
                updates = {
                    "factor": F.least(F.col("factor") * ratio, F.lit(MAX_FACTOR)),
                    f"ratio_{dim}": ratio,
                }
                cells = cells.withColumns(updates).drop("total")
            cells = stage(cells)
            errors = (F.abs(F.col(f"ratio_{dim}") - 1) for dim in range(len(targets)))
            convergence_aggs = F.max(F.greatest(F.lit(0.0), *errors)), F.max(
                F.abs(probability - F.col("before"))
            )
            max_error, max_delta = (
                value or 0 for value in cells.agg(*convergence_aggs).first()
            )
            if min(max_error, max_delta / token_fraction) <= tolerance:
                break
        if max_error > tolerance:
            _log.warning(
                "the mix misses a target by %.2f%% of what its category gives",
                100 * max_error,
            )
        return retain(
            stage(cells.select("cell", "tokens", probability.alias("probability")))
        )


def with_sample_flag(
    docs: DataFrame, categories: Sequence[Column], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Add or replace each document's sampling ``probability`` and ``selected`` flag.

    ``categories`` identify a document's cell and must be in the order used by ``rake``. Unknown cells have probability
    0. Sampling hashes ``doc_id`` with the seed, so it is deterministic across task retries. Rows with the same id,
    including a null id, get the same random value.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("probability", "selected")
    ]
    flagged = _flag_sampled_docs(docs, categories, cells, seed)
    return flagged.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "probability",
        "selected",
    )


def sample_mix(
    docs: DataFrame, categories: Sequence[Column], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the rows that ``with_sample_flag`` selects, preserving all input columns regardless of name."""
    return (
        _flag_sampled_docs(docs, categories, cells, seed)
        .filter("selected")
        .select("row.*")
    )


def _flag_sampled_docs(
    docs: DataFrame, categories: Sequence[Column], cells: DataFrame, seed: int
) -> DataFrame:
    packed = docs.select(
        F.struct("*").alias("row"), "doc_id", _cell_key(categories).alias("cell")
    )
    joined = lookup(
        evaluate_once(packed, cell=F.col("cell")),
        cells,
        "cell",
        "left",
        spread_by="doc_id",
    )
    return joined.fillna(0.0, "probability").withColumn(
        "selected", uniform("doc_id", seed) < F.col("probability")
    )


def _cell_key(categories: Sequence[Column]) -> Column:
    return F.array(
        *(F.coalesce(category.cast("string"), F.lit("")) for category in categories)
    )


def _with_token_target(
    cells: DataFrame, dim: int, target: Target, token_budget: float, is_small: bool
) -> DataFrame:
    """Add each cell's category in one dimension (``category_<dim>``) and that category's token target (``goal_<dim>``)."""
    category_col = f"category_{dim}"
    cells = cells.withColumn(category_col, F.col("cell")[dim])
    cells = _with_group_total(
        cells, [category_col], F.col("tokens"), is_small
    ).withColumnRenamed("total", "available")
    if isinstance(target, Mapping):
        weights = F.map_from_arrays(
            F.lit(list(target)), F.lit([float(weight) for weight in target.values()])
        )
        weight = F.coalesce(F.try_element_at(weights, category_col), F.lit(0.0))
    else:
        weight = F.pow("available", float(target))
    # Prorate each category's weight across its cells, so that every category with tokens is counted once.
    cells = _with_group_total(
        cells.withColumn("all", F.lit(0)),
        ["all"],
        weight * F.try_divide("tokens", "available"),
        is_small,
    )
    return cells.withColumn(
        f"goal_{dim}", F.try_divide(token_budget * weight, "total")
    ).drop("available", "all", "total")


def _with_group_total(
    cells: DataFrame, group_cols: list[str], value: Column, is_small: bool
) -> DataFrame:
    """Add the per-group sum of ``value`` as ``total``. Avoids a shuffle if ``cells`` is small enough to broadcast."""
    if is_small:
        return cells.coalesce(1).withColumn(
            "total", F.sum(value).over(Window.partitionBy(*group_cols))
        )
    return stage(
        with_group_totals(cells, group_cols, {"total": F.sum(value)}, spread_by="cell")
    )
