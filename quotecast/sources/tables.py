"""Reading the project's Parquet tables.

Each table is ``<data_dir>/<name>.parquet``.  Reading is lazy, so column pruning
and predicate pushdown reach the Parquet scan from whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables small enough that spreading them over more tasks never pays.
LOOKUP_TABLES = {"tickers", "models"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A file written as one Parquet row group is read by one task, which would
    then also run every narrow step after the scan (JSON parsing, scoring)
    alone.  When the scan has fewer partitions than the default parallelism,
    a round-robin repartition lets those steps use every core; such an input
    is by definition small, so the extra shuffle is cheap.  Large inputs
    already have enough splits and pass through unchanged.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(target) if splits < target else df


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read one table of the data folder.

    ``spread`` (default: every table but the small lookup tables) applies
    ``spread_small_input`` to the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread is None:
        spread = name not in LOOKUP_TABLES
    return spread_small_input(df) if spread else df
