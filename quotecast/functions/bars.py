"""Expressions that turn topic records into bar fields.

Everything here is a built-in Spark expression, so parsing stays inside the
JVM and, apart from ``from_json``, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Member names of a bar object in the quote API's one-minute series, in order.
BAR_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
# Our names for the five numbers, in the same order.
NUMBER_COLUMNS = ["open", "high", "low", "close", "volume"]
# The model's inputs, in the order the scorers expect them.
FEATURE_COLUMNS = ["open", "high", "low", "volume"]
# Member of a record's value that carries the symbol.
SYMBOL_FIELD = "symbol"

BAR_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in BAR_FIELDS])
MESSAGE_VALUE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in BAR_FIELDS + [SYMBOL_FIELD]]
)

# Local bar time as the API writes it; the seconds are sometimes left out.
LOCAL_TIME_PATTERN = "yyyy-MM-dd HH:mm[:ss]"
# ISO text with its own offset, e.g. 2024-02-05T09:30:00-05:00.
ISO_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss]XXX"
# The same with fractions of a second, or an offset without a colon.
ISO_TIME_TEXT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)$"


def utf8_text(binary: Column) -> Column:
    """Binary to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(binary.cast("string"))


_END = "end of text"


def json_object(text: Column, schema: T.StructType | T.MapType) -> Column:
    """Parse text that is exactly one JSON object; anything else gives null.

    ``from_json`` stops behind the first value and ignores the rest of the text.  So
    the text is parsed as the first of two elements of an array, and the second one
    holds a hash of the text: it is only found there if the text is one whole value.
    A struct has that hash's member as well, always null.  The result of the parse is
    named by the lambda, so it is computed once.
    """
    blank = F.lit(" \t\r\n")
    mark = F.xxhash64(text).cast("string")
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    parsed = F.from_json(marked, T.ArrayType(schema), {"allowSingleQuotes": "false"})

    def first_if_whole(found: Column) -> Column:
        return F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[_END] == mark), F.get(found, F.lit(0)))

    whole = F.ltrim(text, blank).startswith("{") & F.rtrim(text, blank).endswith("}")
    return F.when(whole, F.get(F.transform(F.array(parsed), first_if_whole), F.lit(0)))


def bar_fields(text: Column, schema: T.StructType = MESSAGE_VALUE_SCHEMA) -> Column:
    """Parse JSON text into a struct of string members.

    Member names match exactly and case-sensitively, extra members are
    ignored, a later duplicate member wins, and text that is not one JSON
    object gives null rather than an error.
    """
    return json_object(text, schema)


def to_double(text: Column) -> Column:
    """Decimal text to double with surrounding spaces ignored; other text gives null.

    Letters that mark a Java float, double or hexadecimal number are no part of
    a decimal one.
    """
    return F.when(~text.rlike("[dDfFxX]"), F.trim(text)).try_cast("double")


def clean_symbol(text: Column) -> Column:
    """Symbols are compared trimmed and upper-cased."""
    return F.upper(F.trim(text))


def local_wall_clock(key: Column) -> Column:
    """Parse local bar time text into a timestamp whose UTC reading is the text.

    The explicit ``Z`` makes the result independent of the session time zone;
    ``to_utc_timestamp`` then moves it into the exchange's zone.
    """
    return F.try_to_timestamp(F.concat(key, F.lit("Z")), F.lit(LOCAL_TIME_PATTERN + "X"))


def bar_time(key: Column, zone: Column) -> Column:
    """The UTC instant of a record key.

    Local text is a wall-clock time in ``zone`` (UTC when the zone is null);
    ISO text with an offset is that instant; anything else is null.
    """
    local = F.to_utc_timestamp(local_wall_clock(key), F.coalesce(zone, F.lit("UTC")))
    iso = F.try_to_timestamp(key, F.lit(ISO_TIME_PATTERN))
    exact = F.when(key.rlike(ISO_TIME_TEXT), key).try_cast("timestamp")
    return F.coalesce(local, iso, exact)


def is_finite(x: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False))


def all_finite(cols: list[str]) -> Column:
    out = F.lit(True)
    for name in cols:
        out = out & is_finite(F.col(name))
    return out


def utc_hour_start(ts_ntz: Column) -> Column:
    """Start of the hour of a zone-less timestamp read as UTC, as an instant."""
    return F.make_timestamp(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz),
        F.lit(0), F.lit(0), F.lit("UTC"),
    )
