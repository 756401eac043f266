"""Score streaming transactions for outliers with an isolation forest fitted on historical transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.jobs.outliers import (
    CONTAMINATION,
    validate_contamination,
    with_outlier_flag,
)
from tillscope.operators.features import (
    TRANSACTION_FEATURES,
    basket_totals,
    known_customer_purchases,
    with_derived_features,
)
from tillscope.operators.isolation_forest import fit_forest, with_raw_score
from tillscope.operators.layout import repartition_if_small
from tillscope.operators.quantiles import exact_quantile
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Source, Store, open_store, open_output_store
from tillscope.streaming.replay import replay_table
from tillscope.streaming.upserts import (
    LiveTable,
    start_upsert_query,
    prefilter_by_join_key,
)

TREES_TABLE = "scoring_trees"
MODEL_FILE = "scoring_model.json"
SCORES = LiveTable("scores", ("transaction_id",), None)


def fit_scoring_model(
    purchases: DataFrame,
    store: Store,
    first_scored_day: str,
    contamination: float = CONTAMINATION,
    seed: int = 42,
) -> None:
    """Fit on the ``known_customer_purchases`` before ``first_scored_day`` and persist the model artifacts."""
    validate_contamination(contamination)
    history = materialize(
        purchases.filter(F.col("invoice_date") < _timestamp_literal(first_scored_day))
    )
    first_sale = history.agg(F.min("invoice_date").cast("string")).first()[0]
    training = with_derived_features(history, _timestamp_literal(first_sale))
    trees = materialize(
        fit_forest(training, "transaction_id", TRANSACTION_FEATURES, seed)
    )
    scores = with_raw_score(
        repartition_if_small(training, "transaction_id"), TRANSACTION_FEATURES, trees
    ).select("raw_score")
    model = {
        "features": TRANSACTION_FEATURES,
        "first_sale": first_sale,
        "first_scored_day": first_scored_day,
        "contamination": contamination,
        "seed": seed,
        "cutoff": exact_quantile(materialize(scores), "raw_score", contamination),
    }
    store.publish({TREES_TABLE: trees, MODEL_FILE: model})


def maintain_scores(
    headers: DataFrame, totals: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append a score for each streamed header with matching ``basket_totals``, using the persisted model."""
    model = store.document(MODEL_FILE)

    def score_batch(batch: DataFrame) -> DataFrame:
        purchases = known_customer_purchases(
            batch, prefilter_by_join_key(totals, batch, "transaction_id")
        )
        features = with_derived_features(
            purchases, _timestamp_literal(model["first_sale"])
        )
        scored = with_outlier_flag(
            with_raw_score(features, model["features"], store.table(TREES_TABLE)),
            model["cutoff"],
        )
        return scored.select(
            "transaction_id",
            "invoice_date",
            "n_items",
            "total_value",
            "anomaly_score",
            "is_outlier",
        )

    headers_to_score = headers.filter(
        F.col("invoice_date") >= _timestamp_literal(model["first_scored_day"])
    )
    return start_upsert_query(headers_to_score, store, {SCORES: score_batch}, every)


def read_scores(store: Store) -> DataFrame:
    return SCORES.read(store)


def stream_score_transactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_scored_day: str = "2023-12-01",
) -> DataFrame:
    """Fit a model unless ``output`` has one, replay the headers, and return scores from its first scored day onward."""
    source_store = open_store(spark, source)
    store = open_output_store(spark, output)
    totals = materialize(basket_totals(source_store.table("transaction_items")))
    if MODEL_FILE not in store:
        fit_scoring_model(
            known_customer_purchases(source_store.table("transaction_headers"), totals),
            store,
            first_scored_day,
        )
    maintain_scores(
        replay_table(source_store, "transaction_headers", store), totals, store
    ).awaitTermination()
    return read_scores(store)


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")
