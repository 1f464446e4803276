"""Exact ranks in a total order, by parallel sorting with regular samples.

Every partition sorts its own rows.  Evenly spaced rows of these sorted runs show
how the keys lie and give the splitters; the rows between two splitters meet in one
segment, which is sorted there.  The number of rows in the segments before, plus the
place within its own, is a row's exact rank.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.staging import Scratch
from quotecast.session import ship_code_by_value

SAMPLES = 16  # for each segment; more make the segments more even
_PLACE = (1 << 33) - 1  # the part of monotonically_increasing_id that counts within a partition


def _choose_segments(batches: Iterator[pa.RecordBatch], keys: list[str], splitters: list[tuple]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch[key].to_pylist() for key in keys))
        segments = pa.array([bisect_right(splitters, row) for row in rows], pa.int32())
        yield batch.append_column("_segment", segments)


def with_ranks(scratch: Scratch, rows: DataFrame, keys: list[str], rank: str = "rank") -> DataFrame:
    """Add each row's rank from 1 on in ascending order of ``keys``.

    The keys are whole numbers without nulls.  Rows with equal keys get different
    ranks, in the order in which they were first written, so even a key that most
    rows share is spread over segments.  The driver sees ``SAMPLES`` keys for each
    shuffle partition, however many rows there are.
    """
    ship_code_by_value()
    spark = rows.sparkSession
    runs = rows.sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    runs = scratch.write(runs, f"runs-{rank}")
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    step = max(1, runs.count() // (SAMPLES * segments))
    run, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND(_PLACE)
    # Each run starts to count elsewhere, so that runs shorter than a step are sampled as well.
    regular = runs.where(F.pmod(place + F.xxhash64(run), F.lit(step)) == 0)
    keys = [*keys, "_place"]
    samples = sorted(map(tuple, regular.select(*keys).collect()))
    choose = partial(_choose_segments, keys=keys, splitters=samples[SAMPLES::SAMPLES][: segments - 1])
    schema = f"{runs._jdf.schema().toDDL()}, _segment INT"
    dealt = runs.mapInArrow(choose, schema).repartitionById(segments, F.col("_segment"))
    merged = dealt.sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id().bitwiseAND(_PLACE))
    merged = scratch.write(merged, f"segments-{rank}")
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = merged.groupBy("_segment").count()
    offsets = offsets.select("_segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = merged.join(F.broadcast(offsets), "_segment").withColumn(rank, F.col("_before") + F.col("_place") + 1)
    return ranked.drop("_segment", "_before", "_place")
