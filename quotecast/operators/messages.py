"""Topic records to typed bars.

A topic record carries the bar time as its key (the exchange's local time as
text) and the bar as a JSON value with the string members ``1. open`` ..
``5. volume`` and usually ``symbol``.  Parsing is one projection plus a join
with the small symbol table for the exchange zone, so it needs no shuffle of
the records and works unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.bars import (
    BAR_FIELDS,
    MESSAGE_VALUE_SCHEMA,
    NUMBER_COLUMNS,
    SYMBOL_FIELD,
    all_finite,
    bar_fields,
    bar_time,
    clean_symbol,
    json_object,
    to_double,
    utf8_text,
)

# Columns of a record as the topic reader returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_ID = ["topic", "partition", "offset"]
# Order of records: the greatest is the latest.
RECORD_ORDER = ["timestamp", "topic", "partition", "offset"]
BAR_COLUMNS = ["symbol", "bar_ts"] + NUMBER_COLUMNS
TEXT_COLUMNS = [f"{name}_text" for name in NUMBER_COLUMNS]


def require_message_fields(value_schema: T.StructType) -> None:
    """Raise before planning when a message schema lacks one of the five fields."""
    if not isinstance(value_schema, T.StructType):
        raise ValueError("the message schema must be a StructType")
    missing = [name for name in BAR_FIELDS if name not in value_schema.fieldNames()]
    if missing:
        raise ValueError(f"message schema lacks required fields: {missing}")


def _require_columns(df: DataFrame, names: list[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, broker metadata dropped."""
    _require_columns(messages, ["key", "value"])
    return messages.select(utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"))


def parse_bar_text(messages: DataFrame, value_schema: T.StructType = MESSAGE_VALUE_SCHEMA) -> DataFrame:
    """The five numbered string members of each record's value, as written."""
    require_message_fields(value_schema)
    parsed = messages.select(*RECORD_ID, bar_fields(utf8_text(F.col("value")), value_schema).alias("_j"))
    return parsed.select(
        *RECORD_ID,
        *[F.col("_j").getField(field).alias(name) for field, name in zip(BAR_FIELDS, TEXT_COLUMNS)],
    )


def cast_bar_numbers(bar_text: DataFrame) -> DataFrame:
    """The five text fields as doubles; bad text gives null, never an error."""
    keep = [c for c in bar_text.columns if c not in TEXT_COLUMNS]
    return bar_text.select(
        *keep, *[to_double(F.col(t)).alias(n) for t, n in zip(TEXT_COLUMNS, NUMBER_COLUMNS)]
    )


# Symbol tables up to this many rows (a few MB) are broadcast to every task.
MAX_BROADCAST_ZONES = 200_000


def zone_table(tickers: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ZONES) -> DataFrame:
    """symbol -> IANA zone of its local bar times, one row per symbol.

    The table is counted first (a bounded count over a small table).  Within
    ``max_broadcast_rows`` it is de-duplicated in a single task, with no
    shuffle, and marked for broadcast, so joining it to records moves no
    record.  A larger table is de-duplicated with a shuffle and joined by a
    shuffle join, where adaptive execution splits a hot symbol.
    """
    zones = tickers.select(F.col("symbol").alias("_zone_symbol"), F.col("source_tz").alias("_zone"))
    if zones.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return F.broadcast(zones.coalesce(1).dropDuplicates(["_zone_symbol"]))
    return zones.dropDuplicates(["_zone_symbol"])


def with_zone(df: DataFrame, tickers: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Attach ``_zone`` (null for an unknown or null symbol) with a left join on ``zone_table``."""
    zones = zone_table(tickers)
    joined = df.join(zones, F.col(symbol_col) == F.col("_zone_symbol"), "left")
    return joined.drop("_zone_symbol")


def parse_records(
    messages: DataFrame,
    tickers: DataFrame,
    value_schema: T.StructType = MESSAGE_VALUE_SCHEMA,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every record as a typed bar plus record metadata and a validity flag.

    Columns: the record columns named in ``keep`` (default topic, partition,
    offset, timestamp), ``symbol``, ``bar_ts``, the five numbers and
    ``valid`` (symbol and time known, all five numbers finite).  One row per
    record; repeats and bad records are kept.
    """
    require_message_fields(value_schema)
    keep = ["topic", "partition", "offset", "timestamp"] if keep is None else keep
    _require_columns(messages, ["key", "value"] + keep)
    # Parse each value once, and hand the members on through a one-row
    # generator.  Reading members straight off ``from_json`` lets the optimizer
    # split the parse into one per member, and it pushes filters on parsed
    # fields below a plain projection by inlining the parse into every
    # predicate; neither crosses a generator's output.
    has_symbol = SYMBOL_FIELD in value_schema.fieldNames()
    carried = keep + ([] if "key" in keep else ["key"])
    with_json = messages.select(*carried, bar_fields(utf8_text(F.col("value")), value_schema).alias("_j"))
    j = F.col("_j")
    members = F.struct(
        (clean_symbol(j.getField(SYMBOL_FIELD)) if has_symbol else F.lit(None).cast("string")).alias("symbol"),
        *[to_double(j.getField(f)).alias(n) for f, n in zip(BAR_FIELDS, NUMBER_COLUMNS)],
    )
    fields = with_json.select(*keep, utf8_text(F.col("key")).alias("_key"), F.inline(F.array(members)))
    zoned = with_zone(fields, tickers)
    parsed = zoned.select(
        *keep,
        "symbol",
        bar_time(F.col("_key"), F.col("_zone")).alias("bar_ts"),
        *NUMBER_COLUMNS,
    )
    return parsed.withColumn(
        "valid", F.col("symbol").isNotNull() & F.col("bar_ts").isNotNull() & all_finite(NUMBER_COLUMNS)
    )


def parse_bars(
    messages: DataFrame, tickers: DataFrame, value_schema: T.StructType = MESSAGE_VALUE_SCHEMA
) -> DataFrame:
    """Typed bars (symbol, bar_ts, open, high, low, close, volume), one per record.

    The same code serves batch and streaming inputs.  A schema without the
    five bar fields raises ``ValueError`` before any job runs.
    """
    return parse_records(messages, tickers, value_schema, keep=[]).select(*BAR_COLUMNS)


def valid_records(messages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Only records with a symbol, a bar time and five finite numbers."""
    return parse_records(messages, tickers).filter(F.col("valid")).drop("valid")


def select_features(bars: DataFrame) -> DataFrame:
    """The model's four inputs, chosen by name: open, high, low, volume."""
    return bars.select("open", "high", "low", "volume")


def record_cast_time(messages: DataFrame, tickers: DataFrame) -> DataFrame:
    """topic, partition, offset, symbol and the key as a UTC instant."""
    return parse_records(messages, tickers, keep=RECORD_ID).select(*RECORD_ID, "symbol", "bar_ts")


def quarantine_reason(messages: DataFrame, tickers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each record with the first reason it is unusable, or null when valid.

    Reasons: ``no_value`` (null or empty value), ``bad_json`` (not a JSON
    object once decoded), ``no_time``, ``no_symbol``, ``bad_number`` (one of
    the five numbers null, NaN or infinite).
    """
    keep = RECORD_ID if keep is None else keep
    need = sorted(set(keep) | {"value"})
    parsed = parse_records(messages.withColumn("_value", F.col("value")), tickers, keep=need + ["_value"])
    text = utf8_text(F.col("_value"))
    # Only a value that yielded no member at all can be a non-object; checking
    # the others would parse every value twice.
    nothing_parsed = F.col("symbol").isNull()
    for name in NUMBER_COLUMNS:
        nothing_parsed = nothing_parsed & F.col(name).isNull()
    no_object = nothing_parsed & json_object(text, T.MapType(T.StringType(), T.StringType())).isNull()
    reason = (
        F.when(F.col("_value").isNull() | (F.length(F.col("_value")) == 0), F.lit("no_value"))
        .when(no_object, F.lit("bad_json"))
        .when(F.col("bar_ts").isNull(), F.lit("no_time"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(~all_finite(NUMBER_COLUMNS), F.lit("bad_number"))
    )
    return parsed.withColumn("reason", reason).drop("_value")
