"""Row positions and the text lines exchanged with outside scorers.

``index_within_groups`` numbers rows 0..n-1 inside each group without
collecting a group into one task: a global sort range-partitions the rows
(a busy group spans many partitions), each partition numbers its rows
locally, and a small table of per-partition group counts turns local
numbers into group positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.storagelevel import StorageLevel

from quotecast.functions.bars import FEATURE_COLUMNS, NUMBER_COLUMNS
from quotecast.session import work_root

INDEX_ORDER = ["bar_ts", *NUMBER_COLUMNS]
# Tables of group starts up to this many rows (a few MB) are broadcast to every task.
MAX_BROADCAST_STARTS = 100_000


def index_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "row_idx"
) -> DataFrame:
    """Add ``out`` = 0, 1, 2 ... within each group, ascending by ``order_cols``.

    Nulls sort first and NaN last; rows equal in every order column may take
    their positions in any order.  The sort reads its input twice, first to choose
    the ranges, so the rows are kept on the executors' disks meanwhile and ``df``
    runs once.  The sorted, locally numbered rows are checkpointed to the session's
    checkpoint folder so the counts and the rows agree even if a task is recomputed
    after an executor is lost.
    """
    work_root(df.sparkSession)
    sort_keys: list[Column] = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    cached = df.storageLevel != StorageLevel.NONE  # by the caller, who may still need it
    if not cached:
        df.persist(StorageLevel.DISK_ONLY)
    try:
        numbered = (
            df.orderBy(*sort_keys)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        if not cached:
            df.unpersist()
    counts = numbered.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        "_first",
    ).checkpoint(eager=True)
    if offsets.limit(MAX_BROADCAST_STARTS + 1).count() <= MAX_BROADCAST_STARTS:
        # Spark takes this table to be as large as the rows, and would shuffle them for the join.
        offsets = F.broadcast(offsets)
    cond = F.col("_pid") == F.col("_o_pid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = numbered.join(offsets, cond, "inner")
    idx = (F.col("_start") + F.col("_mid") - F.col("_first")).cast("bigint")
    return joined.select(*df.columns, idx.alias(out))


def index_rows(bars: DataFrame) -> DataFrame:
    """Number each symbol's bars from zero by bar_ts, open, high, low, close, volume."""
    return index_within_groups(bars.select("symbol", "bar_ts", *NUMBER_COLUMNS), ["symbol"], INDEX_ORDER)


def feature_line(cols: list[str] = FEATURE_COLUMNS) -> Column:
    """``[open,high,low,volume]`` with no spaces and ``null`` for a missing value.

    Doubles print in Spark's round-trip form, so reading a line back gives the
    same numbers.
    """
    return F.concat(
        F.lit("["), F.array_join(F.array(*[F.col(c).cast("string") for c in cols]), ",", "null"), F.lit("]")
    )


def format_feature_lines(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "bar_ts", feature_line().alias("line"))


def parse_feature_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Name the four comma-separated fields of each line by position.

    Brackets are stripped; null, empty or unreadable fields give null, and a
    line with other than four fields gives four nulls.
    """
    parts = F.split(F.translate(F.col(line_col), "[]", ""), ",", -1)
    four = F.size(parts) == 4
    return lines.select(
        *[
            F.when(four, F.trim(F.get(parts, i)).try_cast("double")).alias(name)
            for i, name in enumerate(FEATURE_COLUMNS)
        ]
    )
