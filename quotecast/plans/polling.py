"""One round of polling: fetch quotes, publish their bars, score them, and account for all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.bars import clean_symbol
from quotecast.functions.model import TEST_MODEL
from quotecast.plans.ingest import QUOTE_TOPIC, ingest_payloads
from quotecast.plans.streams import score_topic
from quotecast.session import path_exists
from quotecast.sources import http
from quotecast.streaming import scorer as sc

COUNTS = ["requests", "failed", "unusable", "published", "scored"]


def poll_and_score(
    spark: SparkSession,
    requests: DataFrame,
    tickers: DataFrame,
    broker: str,
    round_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    topic_name: str = QUOTE_TOPIC,
    transport: str = "files",
    options: dict[str, str] | None = None,
    model: sc.Scorer = TEST_MODEL,
    api_key: str | None = None,
    max_parallel_requests: int = 4,
    timeout_seconds: float = 30.0,
) -> DataFrame:
    """Return (symbol, requests, failed, unusable, published, scored), one row per symbol.

    ``requests`` has (symbol, url).  Every response is kept in ``round_dir``, which must
    be new: ``payloads`` with the error of failed requests, ``quarantine`` with the
    reason of responses without a series.  Neither stops the round.  The bars of the
    others go to the topic, and what the scorer has not seen of it yet is scored into
    ``out_dir``, as in ``score_topic``.  So ``scored`` counts the rows with a prediction
    that this round added, records left over from an interrupted round included.
    Symbols are compared trimmed and upper-cased.
    """
    if path_exists(spark, round_dir):
        raise ValueError(f"{round_dir} belongs to another round")
    fetched = http.fetch_payloads(requests, api_key, max_parallel_requests, timeout_seconds)
    fetched.write.parquet(f"{round_dir}/payloads")  # a second look at the answers must not ask again
    payloads = spark.read.schema(fetched.schema).parquet(f"{round_dir}/payloads")
    rows = ingest_payloads(spark, payloads, broker, topic_name, f"{round_dir}/quarantine", transport, options)

    earlier = sc.read_scored_batches(spark, out_dir).agg(F.max("batch_id")).first()[0]
    score_topic(spark, tickers, broker, topic_name, out_dir, checkpoint_dir, transport, options, model=model)
    scored = sc.read_scored_batches(spark, out_dir).where(F.col("batch_id") > F.lit(-1 if earlier is None else earlier))

    def counts(rows: DataFrame, **conditions) -> DataFrame:
        found = [F.count_if(conditions.get(name, F.lit(False))).alias(name) for name in COUNTS]
        return rows.groupBy(clean_symbol(F.col("symbol")).alias("symbol")).agg(*found)

    no_response = F.col("reason") == "no_response"
    parts = [
        counts(payloads, requests=F.lit(True)),  # reads no response again
        counts(rows, published=F.col("is_bar"), failed=no_response, unusable=~no_response),
        counts(scored, scored=F.col("predicted_close").isNotNull()),
    ]
    account = parts[0].union(parts[1]).union(parts[2])
    return account.groupBy("symbol").agg(*[F.sum(name).alias(name) for name in COUNTS])
