"""Fetching quote API responses on the executors.

Requests are spread over a bounded number of partitions (the API's rate
limit, not the data size, decides the parallelism), each partition fetching
its rows one after another with a timeout.  The API key is added inside the
task, so it never appears in a query plan or in the stored request URL.
Failures are recorded per row in ``error`` rather than failing the job,
unless ``strict`` is set.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.session import ship_code_by_value

PAYLOAD_SCHEMA = (
    "payload_id long, symbol string, request_url string, fetched_at timestamp, status_code int, body string, error string"
)
_FETCHED = pa.schema(
    [
        ("payload_id", pa.int64()),
        ("symbol", pa.string()),
        ("request_url", pa.string()),
        ("fetched_at", pa.int64()),
        ("status_code", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)
# Characters of URLs and responses that a task collects before it hands them on.
MOST_HELD = 4 << 20
DEFAULT_BASE_URL = "https://quotes.example.invalid/query"


def request_url_column(symbol: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """The one-minute intraday request for a symbol, without the API key."""
    return F.concat(
        F.lit(base_url + "?function=TIME_SERIES_INTRADAY&interval=1min&symbol="), F.url_encode(symbol)
    )


def request_urls(tickers: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request URL per symbol of the symbol table, inactive symbols included."""
    return tickers.select("symbol", request_url_column(F.col("symbol"), base_url).alias("url"))


def _fetcher(api_key: str | None, timeout_seconds: float, strict: bool):
    def fetch(symbol: str | None, url: str) -> tuple:
        full = url
        if api_key and url.lower().startswith(("http://", "https://")):
            full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode({"apikey": api_key})
        fetched_at = time.time_ns() // 1000
        status, body, error = None, None, None
        try:
            with urllib.request.urlopen(full, timeout=timeout_seconds) as resp:
                status = getattr(resp, "status", None) or 200
                body = resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            status, error = exc.code, f"HTTP {exc.code}"
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        if strict and error is not None:
            raise RuntimeError(f"could not read {url}: {error}")
        payload_id = uuid.uuid4().int >> 65  # 63 random bits
        return payload_id, symbol, url, fetched_at, status, body, error

    def fetch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for symbol, url in zip(batch["symbol"], batch["url"]):
                rows.append(fetch(symbol.as_py(), url.as_py()))
                held += len(rows[-1][2] or "") + len(rows[-1][5] or "")
                if held >= MOST_HELD:
                    yield pa.record_batch([*map(pa.array, zip(*rows), _FETCHED.types)], schema=_FETCHED)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([*map(pa.array, zip(*rows), _FETCHED.types)], schema=_FETCHED)

    return fetch_all


def fetch_payloads(
    urls: DataFrame,
    api_key: str | None = None,
    max_parallel_requests: int = 4,
    timeout_seconds: float = 30.0,
    strict: bool = False,
) -> DataFrame:
    """Fetch every ``url`` of ``(symbol, url)`` rows into a payload table.

    Each payload gets an id of its own, so the table can go on to
    ``explode_time_series``.  At most ``max_parallel_requests`` tasks fetch at once.  A retried task
    fetches its rows again, which the API treats as new requests.
    """
    ship_code_by_value()
    spread = urls.select("symbol", "url").repartition(max(1, int(max_parallel_requests)))
    fetched = spread.mapInArrow(_fetcher(api_key, timeout_seconds, strict), PAYLOAD_SCHEMA.replace("timestamp", "long"))
    return fetched.withColumn("fetched_at", F.timestamp_micros("fetched_at"))


def read_payload_files(spark, path: str) -> DataFrame:
    """Saved API responses, one file per response, as a payload table.

    Each file's whole text is one ``body``; ``symbol`` comes from the
    response's Meta Data "2. Symbol" (null when absent), ``request_url`` is
    the file's path and ``payload_id`` a stable hash of it.  Files are read in
    parallel, one row each.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.input_file_name().alias("request_url")
    )
    symbol = F.get_json_object(F.col("body"), "$['Meta Data']['2. Symbol']")
    return files.select(
        F.xxhash64("request_url").alias("payload_id"),
        symbol.alias("symbol"),
        "request_url",
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("int").alias("status_code"),
        "body",
        F.lit(None).cast("string").alias("error"),
    )
