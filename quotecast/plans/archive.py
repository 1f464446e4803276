"""Jobs over the scored archive (``scored_bars``) and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators import repair, reports, scoring, versions
from quotecast.plans.models import training_bars
from quotecast.plans.sql_parts import PARSED_RECORDS_CTE
from quotecast.session import new_work_dir, unsorted_folders
from quotecast.sources import csv_files
from quotecast.sources.tables import read_table

BATCH_FOLDERS = 32


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_bars")


def prediction_errors_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the archived predictions per symbol."""
    return scoring.prediction_errors(_scored(spark, data_dir))


def model_error_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the archived predictions per symbol and week, to see the model drift."""
    week = scoring.week_start("bar_ts").alias("week_start")
    return scoring.prediction_errors(_scored(spark, data_dir), by=["symbol", week])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry model scored on the archived bars, with its errors."""
    return scoring.compare_models(_scored(spark, data_dir), read_table(spark, data_dir, "models"))


def rescore_scored_archive(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Archived bars rescored with a registry model, with the change per row."""
    return scoring.rescore(_scored(spark, data_dir), read_table(spark, data_dir, "models"), model_id)


def scored_archive_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive reduced to one row per symbol and bar time."""
    return versions.scored_archive_latest(_scored(spark, data_dir))


def repair_scored_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The archive in line with the topic's final bars, written to ``out_dir`` (default: a new folder)."""
    model = scoring.select_registry_model(read_table(spark, data_dir, "models"))
    repaired = repair.repair_archive(training_bars(spark, data_dir), scored_archive_latest(spark, data_dir), model)
    out = out_dir or f"{new_work_dir(spark, 'repaired')}/archive"
    repaired.write.parquet(out)
    return spark.read.schema(repaired.schema).parquet(out)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of absolute prediction error per symbol."""
    return reports.error_quantiles(_scored(spark, data_dir))


def bin_predictions(spark: SparkSession, data_dir: str, max_bins: int = 20) -> DataFrame:
    """Each scored bar's predicted close in one of at most ``max_bins`` bins per symbol."""
    return reports.prediction_bins(_scored(spark, data_dir), max_bins).select(
        "symbol", "bar_ts", "predicted_close", "bin_start", "bin_end"
    )


def mean_close_by_bin(spark: SparkSession, data_dir: str, max_bins: int = 20) -> DataFrame:
    """Mean actual close per predicted-close bin of each symbol."""
    return reports.mean_close_by_bin(reports.prediction_bins(_scored(spark, data_dir), max_bins))


def predicted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.predicted_series(_scored(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return reports.preview_rows(_scored(spark, data_dir), n)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.actual_vs_predicted(_scored(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.assemble_features(_scored(spark, data_dir))


def features_vs_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.features_vs_close(_scored(spark, data_dir))


def features_vs_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.features_vs_prices(_scored(spark, data_dir))


def write_scored_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive's scored bars as CSV, replacing the folder, and read it back."""
    out = out_dir or new_work_dir(spark, "scored-csv")
    csv_files.write_scored_csv(_scored(spark, data_dir), out, mode="overwrite")
    return csv_files.read_scored_csv(spark, out)


def read_scored_csv(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Read a folder of scored CSV files; by default one written from the archive.

    The default folder has ``batch_id=N`` sub-folders, as the streaming sink writes
    them.  Each holds a stretch of the archived micro-batches from N on, so that there
    are at most ``BATCH_FOLDERS`` however many batches the archive has.
    """
    if csv_dir is None:
        csv_dir = new_work_dir(spark, "scored-csv-batches")
        scored = _scored(spark, data_dir)
        first, last = scored.agg(F.min("batch_id"), F.max("batch_id")).first()
        stretch = ((last or 0) - (first or 0)) // BATCH_FOLDERS + 1
        batch = F.col("batch_id") - F.pmod(F.col("batch_id") - F.lit(first), F.lit(stretch))
        with unsorted_folders(spark, BATCH_FOLDERS + 1):  # and one for rows without a batch
            csv_files.write_scored_csv(scored.withColumn("batch_id", batch), csv_dir, folders_by=["batch_id"])
    return csv_files.read_scored_csv(spark, csv_dir)


def scored_report_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, csv_dir: str | None = None
) -> DataFrame:
    """Write the five chart tables of scored bars and list what was written.

    The scored bars are the archive table, or the CSV output of a scoring job
    when ``csv_dir`` is given.  Tables: predicted_series, mean_close_by_bin,
    actual_vs_predicted, features_vs_close, features_vs_prices, each a Parquet
    folder under ``out_dir``.  The result has one row per table with its row
    count, read back from the written files.
    """
    out = out_dir or new_work_dir(spark, "scored-reports")
    scored = csv_files.read_scored_csv(spark, csv_dir) if csv_dir else _scored(spark, data_dir)
    tables = {
        "predicted_series": reports.predicted_series(scored),
        "mean_close_by_bin": reports.mean_close_by_bin(reports.prediction_bins(scored)),
        "actual_vs_predicted": reports.actual_vs_predicted(scored),
        "features_vs_close": reports.features_vs_close(scored),
        "features_vs_prices": reports.features_vs_prices(scored),
    }
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(f"{out}/{name}").alias("path"), "rows"
        )
        for name in tables
    ]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


# -- DuckDB statements -------------------------------------------------------------

_FINITE_ERRORS = "isfinite(\"close\") AND isfinite(predicted_close)"

MODEL_ERROR_BY_WEEK_SQL = f"""
SELECT symbol, CAST(date_trunc('week', timezone('UTC', bar_ts)) AS DATE) AS week_start, count(*) AS n,
       avg(abs(predicted_close - "close")) AS mae,
       sqrt(avg((predicted_close - "close") * (predicted_close - "close"))) AS rmse,
       avg(predicted_close - "close") AS bias
FROM scored_bars
WHERE {_FINITE_ERRORS}
GROUP BY ALL
"""

PREDICTION_ERRORS_BY_SYMBOL_SQL = f"""
SELECT symbol, count(*) AS n,
       avg(abs(predicted_close - "close")) AS mae,
       sqrt(avg((predicted_close - "close") * (predicted_close - "close"))) AS rmse,
       avg(predicted_close - "close") AS bias
FROM scored_bars
WHERE {_FINITE_ERRORS}
GROUP BY symbol
"""

_REGISTRY_PREDICTION = """
round_even((m.intercept + m.w_open * s."open" + m.w_high * s.high + m.w_low * s.low + m.w_volume * s.volume) * 100, 0) / 100
"""

COMPARE_MODELS_SQL = f"""
SELECT m.model_id, m.name, m.version, m.status, count(s."close")::BIGINT AS n,
       avg(abs({_REGISTRY_PREDICTION} - s."close")) AS mae,
       sqrt(avg(({_REGISTRY_PREDICTION} - s."close") * ({_REGISTRY_PREDICTION} - s."close"))) AS rmse
FROM models m
LEFT JOIN scored_bars s
  ON isfinite(s."open") AND isfinite(s.high) AND isfinite(s.low) AND isfinite(s.volume) AND isfinite(s."close")
GROUP BY m.model_id, m.name, m.version, m.status
"""

RESCORE_SCORED_ARCHIVE_SQL = f"""
WITH m AS (
    SELECT * FROM models WHERE status = 'active' ORDER BY trained_at DESC, model_id DESC LIMIT 1
)
SELECT s.symbol, s.bar_ts, s.batch_id, s.predicted_close, p.new_predicted_close,
       p.new_predicted_close - s.predicted_close AS delta, m.model_id
FROM scored_bars s CROSS JOIN m,
LATERAL (SELECT CASE WHEN isfinite(s."open") AND isfinite(s.high) AND isfinite(s.low) AND isfinite(s.volume)
                     THEN {_REGISTRY_PREDICTION} END AS new_predicted_close) p
"""

SCORED_ARCHIVE_LATEST_SQL = """
SELECT symbol, bar_ts,
       arg_max_null("open", k) AS "open", arg_max_null(high, k) AS high, arg_max_null(low, k) AS low,
       arg_max_null("close", k) AS "close", arg_max_null(volume, k) AS volume,
       arg_max_null(predicted_close, k) AS predicted_close, arg_max_null(batch_id, k) AS batch_id,
       arg_max_null(written_at, k) AS written_at
FROM (
    SELECT *, (written_at IS NOT NULL, written_at, batch_id IS NOT NULL, batch_id, volume IS NOT NULL, volume,
               "close" IS NOT NULL, "close", "open" IS NOT NULL, "open", high IS NOT NULL, high,
               low IS NOT NULL, low, predicted_close IS NOT NULL, predicted_close) AS k
    FROM scored_bars
)
GROUP BY symbol, bar_ts
"""

REPAIR_SCORED_ARCHIVE_SQL = "WITH " + PARSED_RECORDS_CTE + f""",
final AS (
    SELECT symbol, bar_ts, arg_max({{'o': "open", 'h': high, 'l': low, 'c': "close", 'v': volume}}, k) AS n
    FROM (SELECT *, ("timestamp", topic, "partition", "offset") AS k FROM checked WHERE valid) GROUP BY ALL
),
archive AS ({SCORED_ARCHIVE_LATEST_SQL}),
m AS (SELECT * FROM models WHERE status = 'active' ORDER BY trained_at DESC, model_id DESC LIMIT 1),
met AS (
    SELECT COALESCE(f.symbol, a.symbol) AS symbol, COALESCE(f.bar_ts, a.bar_ts) AS bar_ts, n, predicted_close AS old,
           a."open" AS o, a.high AS h, a.low AS l, a."close" AS c, a.volume AS v,
           CASE WHEN f.symbol IS NULL THEN 'unmatched' WHEN a.symbol IS NULL THEN 'add'
                WHEN isfinite(predicted_close) AND a."open" = n.o AND a.high = n.h AND a.low = n.l AND a.volume = n.v
                THEN 'keep' ELSE 'rescore' END AS action
    FROM final f FULL JOIN archive a ON f.symbol = a.symbol AND f.bar_ts = a.bar_ts
)
SELECT symbol, bar_ts,
       CASE WHEN action = 'unmatched' THEN o ELSE n.o END AS "open",
       CASE WHEN action = 'unmatched' THEN h ELSE n.h END AS high,
       CASE WHEN action = 'unmatched' THEN l ELSE n.l END AS low,
       CASE WHEN action = 'unmatched' THEN c ELSE n.c END AS "close",
       CASE WHEN action = 'unmatched' THEN v ELSE n.v END AS volume,
       CASE WHEN action IN ('keep', 'unmatched') THEN old
            ELSE round_even((intercept + w_open * n.o + w_high * n.h + w_low * n.l + w_volume * n.v) * 100, 0) / 100
       END AS predicted_close,
       CASE WHEN action IN ('rescore', 'add') THEN model_id END AS model_id, action
FROM met CROSS JOIN m
"""

_BINNED = """
usable AS (
    SELECT *, round(predicted_close * 100)::BIGINT AS c
    FROM scored_bars WHERE predicted_close IS NOT NULL AND NOT isnan(predicted_close)
),
stats AS (
    SELECT symbol, min(c) AS lo, max(c) AS hi FROM usable GROUP BY symbol
),
steps AS (
    SELECT (m * 10::BIGINT ** k)::BIGINT AS s FROM range(0, 18) r(k), (VALUES (1), (2), (5)) v(m)
),
chosen AS (
    SELECT st.symbol, min(sp.s) AS step
    FROM stats st, steps sp
    WHERE floor(st.hi / sp.s) - floor(st.lo / sp.s) + 1 <= 20
    GROUP BY st.symbol
),
binned AS (
    SELECT u.symbol, u.bar_ts, u.predicted_close, u."close",
           (floor(u.c / ch.step) * ch.step)::DOUBLE / 100.0 AS bin_start,
           (floor(u.c / ch.step) * ch.step + ch.step)::DOUBLE / 100.0 AS bin_end
    FROM usable u JOIN chosen ch ON u.symbol IS NOT DISTINCT FROM ch.symbol
)
"""

BIN_PREDICTIONS_SQL = f"""
WITH {_BINNED}
SELECT symbol, bar_ts, predicted_close, bin_start, bin_end FROM binned
"""

MEAN_CLOSE_BY_BIN_SQL = f"""
WITH {_BINNED}
SELECT symbol, bin_start, bin_end, count(*) AS n_rows,
       CASE WHEN bool_or(isnan("close") OR isinf("close")) THEN avg("close")
            ELSE avg("close"::DECIMAL(38, 12))::DOUBLE END AS mean_close
FROM binned GROUP BY symbol, bin_start, bin_end
"""

PREDICTED_SERIES_SQL = """
SELECT symbol, bar_ts, predicted_close FROM scored_bars
"""

ACTUAL_VS_PREDICTED_SQL = """
SELECT symbol, bar_ts, 'close' AS series, "close" AS price FROM scored_bars
UNION ALL
SELECT symbol, bar_ts, 'predicted_close' AS series, predicted_close AS price FROM scored_bars
"""

_FEATURES = """
[COALESCE("open", 'NaN'::DOUBLE), COALESCE(high, 'NaN'::DOUBLE), COALESCE(low, 'NaN'::DOUBLE),
 COALESCE(volume, 'NaN'::DOUBLE)]
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT symbol, bar_ts, {_FEATURES} AS features FROM scored_bars
"""

FEATURES_VS_CLOSE_SQL = f"""
SELECT {_FEATURES} AS features, "close" FROM scored_bars
"""

FEATURES_VS_PRICES_SQL = f"""
SELECT {_FEATURES} AS features, 'close' AS series, "close" AS price FROM scored_bars
UNION ALL
SELECT {_FEATURES} AS features, 'predicted_close' AS series, predicted_close AS price FROM scored_bars
"""

WRITE_SCORED_CSV_SQL = """
SELECT "open", high, low, "close", volume, bar_ts, predicted_close, symbol FROM scored_bars
"""

READ_SCORED_CSV_SQL = WRITE_SCORED_CSV_SQL

PREVIEW_ROWS_SQL = """
SELECT "open", high, low, "close", volume, bar_ts, predicted_close, symbol, batch_id, written_at
FROM scored_bars
ORDER BY bar_ts NULLS FIRST, symbol NULLS FIRST, "open" NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
         "close" NULLS FIRST, volume NULLS FIRST, predicted_close NULLS FIRST, batch_id NULLS FIRST,
         written_at NULLS FIRST
LIMIT 5
"""
