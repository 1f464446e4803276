"""The linear close model as a column expression.

close ~ intercept + w_open*open + w_high*high + w_low*low + w_volume*volume.
The terms are added left to right in doubles and the result is rounded to
cents half to even, the way scored prices are published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotecast.functions.bars import FEATURE_COLUMNS, all_finite


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    w_open: float
    w_high: float
    w_low: float
    w_volume: float
    model_id: int | None = None

    @property
    def weights(self) -> list[float]:
        return [self.w_open, self.w_high, self.w_low, self.w_volume]

    @classmethod
    def from_row(cls, row) -> "LinearModel":
        return cls(
            float(row["intercept"]), float(row["w_open"]), float(row["w_high"]),
            float(row["w_low"]), float(row["w_volume"]),
            int(row["model_id"]) if "model_id" in row.asDict() and row["model_id"] is not None else None,
        )


# Fixed test model: intercept 0.777, weights open -0.56, high 0.78, low 0.78,
# volume 0.001.  Used by the checks and as the default scoring model.
TEST_MODEL = LinearModel(0.777, -0.56, 0.78, 0.78, 0.001)


def _term(w) -> Column:
    return w if isinstance(w, Column) else F.lit(float(w))


def raw_estimate(model: LinearModel, features: list[str] = FEATURE_COLUMNS) -> Column:
    """Unrounded estimate; null unless every feature is finite."""
    x = _term(model.intercept)
    for w, name in zip(model.weights, features):
        x = x + _term(w) * F.col(name)
    return F.when(all_finite(features), x)


def round_cents(x: Column) -> Column:
    """Round to cents, ties to even, on the exact binary value."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def predicted_close(model: LinearModel, features: list[str] = FEATURE_COLUMNS) -> Column:
    return round_cents(raw_estimate(model, features))
