"""Scoring bars with a linear close model and measuring its errors.

The model is a handful of numbers, so scoring is a projection: the weights
become literals of one arithmetic expression that runs in the scan's stage
with no shuffle and no Python.  Error summaries are single aggregations with
map-side partial aggregation, so a busy symbol never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions.bars import FEATURE_COLUMNS, NUMBER_COLUMNS, all_finite, is_finite
from quotecast.functions.model import TEST_MODEL, LinearModel, predicted_close, raw_estimate, round_cents

MODEL_COLUMNS = ["intercept", "w_open", "w_high", "w_low", "w_volume"]
SCORED_BAR_COLUMNS = ["symbol", "bar_ts", *NUMBER_COLUMNS, "predicted_close"]


def predict_close(bars: DataFrame, model: LinearModel = TEST_MODEL, out: str = "predicted_close") -> DataFrame:
    """Append the model's estimate of each bar's own close, rounded to cents.

    A bar with a null, NaN or infinite input keeps its row with a null estimate.
    """
    for name in FEATURE_COLUMNS:
        if name not in bars.columns:
            raise ValueError(f"scoring input lacks column {name!r}")
    return bars.withColumn(out, predicted_close(model))


def raw_and_rounded(bars: DataFrame, model: LinearModel = TEST_MODEL) -> DataFrame:
    """The unrounded estimate ``raw`` and its cent-rounded ``predicted_close``."""
    return bars.withColumn("raw", raw_estimate(model)).withColumn("predicted_close", round_cents(F.col("raw")))


def select_registry_model(models: DataFrame, model_id: int | None = None) -> LinearModel:
    """Pick a model from the registry.

    With no ``model_id``, the ``active`` model with the latest ``trained_at``
    wins (ties: the larger id).  An unknown id raises ``ValueError``.  Only one
    row reaches the driver.
    """
    cols = ["model_id", *MODEL_COLUMNS]
    if model_id is None:
        rows = (
            models.filter(F.col("status") == "active")
            .orderBy(F.col("trained_at").desc_nulls_last(), F.col("model_id").desc())
            .select(*cols)
            .limit(1)
            .collect()
        )
        if not rows:
            raise ValueError("the model registry holds no active model")
    else:
        rows = models.filter(F.col("model_id") == F.lit(int(model_id))).select(*cols).limit(1).collect()
        if not rows:
            raise ValueError(f"unknown model_id {model_id}")
    return LinearModel.from_row(rows[0])


def score_with_registry(bars: DataFrame, models: DataFrame, model_id: int | None = None) -> DataFrame:
    """Score with a registry model; the model's id is kept in ``model_id``."""
    model = select_registry_model(models, model_id)
    return predict_close(bars, model).withColumn("model_id", F.lit(model.model_id).cast("bigint"))


def rescore(scored: DataFrame, models: DataFrame, model_id: int | None = None) -> DataFrame:
    """Rescore archived bars and show how each new estimate differs from the old."""
    model = select_registry_model(models, model_id)
    return scored.select(
        "symbol",
        "bar_ts",
        "batch_id",
        "predicted_close",
        predicted_close(model).alias("new_predicted_close"),
    ).select(
        "*",
        (F.col("new_predicted_close") - F.col("predicted_close")).alias("delta"),
        F.lit(model.model_id).cast("bigint").alias("model_id"),
    )


def week_start(ts: str) -> Column:
    """The Monday, in UTC, of an instant's week."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday


def prediction_errors(scored: DataFrame, by: list[str | Column] | None = None) -> DataFrame:
    """Per symbol (or per ``by``): n, mean absolute error, root mean squared error and bias."""
    err = F.col("predicted_close") - F.col("close")
    return (
        scored.filter(is_finite(F.col("close")) & is_finite(F.col("predicted_close")))
        .groupBy(*(by or ["symbol"]))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(err).alias("bias"),
        )
    )


def compare_models(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Score every registry model on the same bars in one pass and compare their errors.

    The registry is a constant of the plan: each bar meets its models inside the
    task that reads it, and only one sum per task and model is shuffled.
    """
    registry = models.select("model_id", "name", "version", "status", *MODEL_COLUMNS)
    rows = registry.collect()  # one row of a few numbers per model
    named = registry.select("model_id", "name", "version", "status")
    if not rows:
        return named.selectExpr("*", "0L AS n", "CAST(NULL AS double) AS mae", "CAST(NULL AS double) AS rmse")
    fields = [("_id", "model_id", "bigint"), *((f"_{c}", c, "double") for c in MODEL_COLUMNS)]
    each = [F.struct(*[F.lit(row[c]).cast(kind).alias(name) for name, c, kind in fields]) for row in rows]
    used = scored.filter(all_finite(FEATURE_COLUMNS + ["close"])).select(*FEATURE_COLUMNS, "close")
    met = used.select("*", F.inline(F.array(*each)))
    err = predicted_close(LinearModel(*[F.col(f"_{c}") for c in MODEL_COLUMNS])) - F.col("close")
    errors = met.groupBy(F.col("_id").alias("model_id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
    return named.join(errors, "model_id", "left").select(
        *named.columns, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mae", "rmse"
    )


def attach_predictions(indexed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Attach a separate predictions table to bars by symbol and row position.

    A left join on (symbol, row_idx) where null symbols match each other; bars
    without a prediction get null and predictions without a bar are ignored.
    Both sides are large, so this is a shuffle join on a high-cardinality key.
    """
    preds = predictions.select(
        F.col("symbol").alias("_p_symbol"), F.col("row_idx").alias("_p_idx"), F.col("predicted_close")
    )
    cond = F.col("symbol").eqNullSafe(F.col("_p_symbol")) & (F.col("row_idx") == F.col("_p_idx"))
    return indexed.join(preds, cond, "left").select(
        "symbol", "bar_ts", *NUMBER_COLUMNS, "predicted_close", "row_idx"
    )




def load_spark_ml_model(path: str) -> LinearModel:
    """Coefficients of a saved Spark ML ``LinearRegressionModel`` as a ``LinearModel``.

    The model must have been fitted on the features open, high, low, volume in
    that order; scoring then stays a column expression.
    """
    from pyspark.ml.regression import LinearRegressionModel

    fitted = LinearRegressionModel.load(path)
    weights = [float(w) for w in fitted.coefficients]
    if len(weights) != len(FEATURE_COLUMNS):
        raise ValueError(f"expected {len(FEATURE_COLUMNS)} coefficients, found {len(weights)}")
    return LinearModel(float(fitted.intercept), *weights)
