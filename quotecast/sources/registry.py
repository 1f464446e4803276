"""A folder of linear close models, and the record of the one that scoring uses.

Models are rows in the layout of the ``models`` table and are only ever added.  Which
of them is promoted stands in a record of its own that changes in one step, so
scorers that start meanwhile find the old or the new model, never none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.model import LinearModel
from quotecast.operators.scoring import select_registry_model
from quotecast.session import path_exists

MODEL_SCHEMA = (
    "model_id long, name string, version int, trained_at timestamp, intercept double, w_open double, "
    "w_high double, w_low double, w_volume double, status string, notes string"
)


def _promotions(registry_dir: str) -> str:
    return f"{registry_dir.rstrip('/')}/_promotions"  # readers of the models skip names with an underscore


def read_models(spark: SparkSession, registry_dir: str) -> DataFrame:
    """All models of the registry; none if the folder does not exist yet."""
    if not path_exists(spark, registry_dir):
        return spark.createDataFrame([], MODEL_SCHEMA)
    return spark.read.schema(MODEL_SCHEMA).parquet(registry_dir)


def add_models(models: DataFrame, registry_dir: str) -> None:
    """Add models whose ids the registry does not hold yet."""
    models.select(*[name.split()[0] for name in MODEL_SCHEMA.split(", ")]).write.mode("append").parquet(registry_dir)


def unused_model_id(spark: SparkSession, registry_dir: str) -> int:
    highest = read_models(spark, registry_dir).agg(F.max("model_id")).first()[0]
    return 1 if highest is None else highest + 1
