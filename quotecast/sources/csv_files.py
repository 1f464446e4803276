"""Scored bars as CSV files in the legacy scored-output column layout.

Header: Open,High,Low,Close,Volume,Date,Predicted Close Price,Symbol.  Date is
ISO-8601 text with a UTC offset, null is an empty field.  The scan maps the
headers back to snake_case names with an explicit schema, which saves the
extra pass that schema inference would cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scored columns and the CSV header each one is written under, in file order.
CSV_COLUMNS = [
    ("open", "Open"),
    ("high", "High"),
    ("low", "Low"),
    ("close", "Close"),
    ("volume", "Volume"),
    ("bar_ts", "Date"),
    ("predicted_close", "Predicted Close Price"),
    ("symbol", "Symbol"),
]
SCORED_CSV_COLUMNS = [name for name, _ in CSV_COLUMNS]
# Numeric offset even for UTC (+00:00 rather than Z); microseconds keep the round trip exact.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
CSV_SCHEMA = T.StructType(
    [
        T.StructField(header, T.TimestampType() if name == "bar_ts" else T.StringType() if name == "symbol" else T.DoubleType())
        for name, header in CSV_COLUMNS
    ]
)


# Outer spaces belong to a symbol, and an empty one is not a missing one.
_TEXT_AS_IS = {
    "header": True,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A line break would end the row, so such a symbol is written in percent codes behind
# a mark.  Symbols without the mark, which is all that other programs write, stay as
# they are.
_CODES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]
_CODED = "%coded:"


def to_csv_layout(scored: DataFrame, more_columns: Sequence[str] = ()) -> DataFrame:
    symbol = F.col("symbol")
    coded = symbol
    for plain, code in _CODES:
        coded = F.replace(coded, F.lit(plain), F.lit(code))
    needed = symbol.rlike(r"[\n\r]") | symbol.startswith(_CODED)
    columns = {"symbol": F.when(needed, F.concat(F.lit(_CODED), coded)).otherwise(symbol)}
    usual = [columns.get(name, F.col(name)).alias(header) for name, header in CSV_COLUMNS]
    return scored.select(*usual, *more_columns)


def write_scored_csv(
    scored: DataFrame, path: str, mode: str = "overwrite", more_columns: Sequence[str] = (), folders_by: Sequence[str] = ()
) -> None:
    """Write scored bars as CSV with a header; ``overwrite`` replaces the folder.

    ``more_columns`` are written behind the usual ones, under their own names.  Each
    value of ``folders_by`` gets a sub-folder.
    """
    layout = to_csv_layout(scored, [*more_columns, *folders_by])
    layout.write.mode(mode).partitionBy(*folders_by).options(**_TEXT_AS_IS).csv(path)


def read_scored_csv(spark: SparkSession, path: str, keep: list[str] | None = None) -> DataFrame:
    """Read scored CSV files (part files, ``batch_id=N`` sub-folders) into typed rows.

    Columns are found by the names in the header, in any order; files whose
    headers differ from each other raise.  Without a Symbol column the symbol is
    null; a header that lacks another column raises.  ``keep`` names further
    columns to return, such as the folders' ``batch_id``.
    """
    # Reads the first line of one file.
    header = spark.read.option("header", True).csv(path).columns
    kinds = {field.name: field for field in CSV_SCHEMA}
    lacking = [name for name in kinds if name not in header and name != "Symbol"]
    if lacking and header:
        raise ValueError(f"the CSV header lacks {lacking}")
    found = [kinds.get(name, T.StructField(name, T.StringType())) for name in header if name != "batch_id"]
    df = (
        spark.read.schema(T.StructType(found) if found else CSV_SCHEMA)
        .options(**_TEXT_AS_IS, enforceSchema=False, nullValue="\u0000", mode="PERMISSIVE")
        .csv(path)
    )
    if "Symbol" not in df.columns:
        df = df.withColumn("Symbol", F.lit(None).cast("string"))
    written = F.col("Symbol")
    symbol = F.substring(written, len(_CODED) + 1, (1 << 31) - 1)
    for plain, code in reversed(_CODES):
        symbol = F.replace(symbol, F.lit(code), F.lit(plain))
    symbol = F.when(written.startswith(_CODED), symbol).otherwise(written)
    named = [F.col(f"`{header}`").alias(name) for name, header in CSV_COLUMNS]
    return df.withColumn("Symbol", symbol).select(*named, *(keep or []))
