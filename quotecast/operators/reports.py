"""Tables behind the analysis charts of scored bars.

Each analysis chart is served by the table it draws: the predicted
series, a calibration curve over predicted-close bins, actual against
predicted close, and both against the feature vector.  Bins are computed
per symbol with one aggregation and attached back through a join on the
small per-symbol table, never with a window over a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions.bars import FEATURE_COLUMNS, is_finite

SCORED_ORDER = [
    "bar_ts", "symbol", "open", "high", "low", "close", "volume", "predicted_close", "batch_id", "written_at",
]
SCORED_LAYOUT = [
    "open", "high", "low", "close", "volume", "bar_ts", "predicted_close", "symbol", "batch_id", "written_at",
]
# Bin widths in cents: 1, 2 and 5 times each power of ten up to 10^17.
BIN_STEPS_CENTS = [m * 10**k for k in range(18) for m in (1, 2, 5)]


def predicted_series(scored: DataFrame) -> DataFrame:
    """Predicted close along time per symbol, sorted for a line chart."""
    return scored.select("symbol", "bar_ts", "predicted_close").orderBy(
        F.col("symbol").asc_nulls_first(), F.col("bar_ts").asc_nulls_first(), F.col("predicted_close").asc_nulls_first()
    )


def preview_rows(scored: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return scored.orderBy(*[F.col(c).asc_nulls_first() for c in SCORED_ORDER]).limit(n).select(*SCORED_LAYOUT)


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """Actual and predicted close as two series labelled by their column names."""
    return scored.unpivot(["symbol", "bar_ts"], ["close", "predicted_close"], "series", "price")


def feature_array(cols: list[str] = FEATURE_COLUMNS) -> Column:
    """open, high, low, volume as an array of doubles; a null input becomes NaN."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in cols])


def assemble_features(scored: DataFrame, as_vector: bool = False) -> DataFrame:
    """symbol, bar_ts and the feature vector of every scored bar.

    ``as_vector=True`` returns an ML vector through ``VectorAssembler`` with
    ``handleInvalid="keep"`` (nulls become NaN) for use with Spark ML.
    """
    if as_vector:
        from pyspark.ml.feature import VectorAssembler

        assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep")
        return assembler.transform(scored.select("symbol", "bar_ts", *FEATURE_COLUMNS)).select(
            "symbol", "bar_ts", "features"
        )
    return scored.select("symbol", "bar_ts", feature_array().alias("features"))


def features_vs_close(scored: DataFrame) -> DataFrame:
    return scored.select(feature_array().alias("features"), "close")


def features_vs_prices(scored: DataFrame) -> DataFrame:
    return scored.select(feature_array().alias("features"), "close", "predicted_close").unpivot(
        ["features"], ["close", "predicted_close"], "series", "price"
    )


def prediction_bins(scored: DataFrame, max_bins: int = 20) -> DataFrame:
    """Every usable scored row with its predicted-close bin [bin_start, bin_end).

    Per symbol (null is one group) in integer cents c: lo and hi are the
    extremes, and the step is the smallest of 1, 2, 5, 10, 20, 50 ... cents
    with floor(hi/step) - floor(lo/step) + 1 <= max_bins.
    """
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    cents = F.round(F.col("predicted_close") * 100).try_cast("bigint")
    usable = scored.filter(is_finite(F.col("predicted_close"))).withColumn("_c", cents).filter("_c IS NOT NULL")
    stats = usable.groupBy("symbol").agg(F.min("_c").alias("_lo"), F.max("_c").alias("_hi"))
    steps = F.array(*[F.lit(s).cast("bigint") for s in BIN_STEPS_CENTS])
    fits = F.filter(
        steps,
        lambda s: F.floor(F.col("_lo_hi._hi") / s) - F.floor(F.col("_lo_hi._lo") / s) + 1 <= F.lit(max_bins),
    )
    per_symbol = stats.select(
        F.col("symbol").alias("_s_symbol"),
        F.struct(F.col("_lo").alias("_lo"), F.col("_hi").alias("_hi")).alias("_lo_hi"),
    ).select("_s_symbol", F.element_at(fits, 1).alias("_step"))
    joined = usable.join(per_symbol, F.col("symbol").eqNullSafe(F.col("_s_symbol")), "inner")
    # Edges are whole cents divided once by 100, so 101.40 + 0.20 reads 101.6.
    start_cents = F.floor(F.col("_c") / F.col("_step")) * F.col("_step")
    return joined.select(
        "symbol",
        "bar_ts",
        "predicted_close",
        "close",
        (start_cents.cast("double") / F.lit(100.0)).alias("bin_start"),
        ((start_cents + F.col("_step")).cast("double") / F.lit(100.0)).alias("bin_end"),
    )


def mean_close_by_bin(binned: DataFrame) -> DataFrame:
    """Calibration curve: rows and mean actual close per symbol and bin.

    Closes are summed as decimals (prices have few decimal places), so the
    mean does not depend on the order partial sums meet in; a NaN or infinite
    close falls back to the double mean, which carries it through.
    """
    odd = F.isnan("close") | (F.abs(F.col("close")) == F.lit(float("inf")))
    exact = F.avg(F.col("close").cast("decimal(38,12)")).cast("double")
    return binned.groupBy("symbol", "bin_start", "bin_end").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when(F.max(odd.cast("int")) == 1, F.avg("close")).otherwise(exact).alias("mean_close"),
    )


def error_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute error per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy
    symbol is summarised map-side; rank error is at most n / accuracy.
    """
    err = F.abs(F.col("predicted_close") - F.col("close"))
    q = F.percentile_approx(err, [0.5, 0.9, 0.99], accuracy)
    return (
        scored.filter(is_finite(F.col("close")) & is_finite(F.col("predicted_close")))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("symbol", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
    )
