"""Retraining the close model and choosing among all known models by newer bars."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.operators.fitting import fit_close_model, model_registry_row
from quotecast.operators.scoring import compare_models
from quotecast.sources import registry

REPORT_SCHEMA = "model_id long, n_test long, rmse double, promoted boolean"


def best_model(errors: dict[int, float | None], new_id: int) -> int | None:
    """The model with the lowest finite error.

    Of equal ones a known model goes before the new one, then the larger id.
    Errors count as equal within rounding, as they are summed in no fixed order.
    """
    finite = {model: rmse for model, rmse in errors.items() if rmse is not None and math.isfinite(rmse)}
    least = min(finite.values(), default=None)
    equal = [model for model, rmse in finite.items() if math.isclose(rmse, least, rel_tol=1e-12)]
    return max(equal, key=lambda model: (model != new_id, model), default=None)


def retrain_and_promote(bars: DataFrame, registry_dir: str, cutoff: datetime) -> DataFrame:
    """Fit a model on the bars before ``cutoff`` and promote the best of all on the others.

    Returns (model_id, n_test, rmse, promoted), a row per model of the registry and one
    with a null id for the new one, which joins the registry under an unused id.
    Without bars to test on, no model is promoted and the one before stays.  Without
    bars to train on it raises, and the registry stays as it is.
    """
    spark = bars.sparkSession
    older = F.col("bar_ts") < F.lit(cutoff).cast("timestamp")
    fit = fit_close_model(bars.where(older))
    new_id = registry.unused_model_id(spark, registry_dir)
    registry.add_models(model_registry_row(spark, fit, new_id), registry_dir)
    tested = compare_models(bars.where(~older), registry.read_models(spark, registry_dir)).collect()  # a row per model
    best = best_model({row["model_id"]: row["rmse"] for row in tested}, new_id)
    if best is not None:
        registry.promote(spark, registry_dir, best)
    report = [
        (None if row["model_id"] == new_id else row["model_id"], row["n"], row["rmse"], row["model_id"] == best)
        for row in tested
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)
