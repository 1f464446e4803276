"""Secret scans with a ledger of the text versions that were scanned already.

Every version of a text is addressed by the SHA-256 of its content.  The ledger
is a table with one row per scanned content and version of the rules.  A scan
reads only contents that the ledger lacks for the current rules, each once
however many documents hold it, adds them, and joins the findings back to all
documents.  Changed rules get another version and so a new scan of everything.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.staging import Scratch
from quotecast.session import path_exists, ship_code_by_value

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob binary, spans {SPANS}, rules string"


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0


# Passwords and tokens that are assigned, cloud access keys, and long hexadecimal keys.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Names the exact rules, so that any change to them counts as new ones."""
    return hashlib.sha256(repr(tuple(map(tuple, rules))).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: list[tuple[str, re.Pattern, int, int]]) -> list[dict]:
    """Spans in code points by start, then in the order of the rules.

    Matches of a rule never overlap; one that is too short is dropped, and the
    search goes on behind it.
    """
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, least, group) in enumerate(rules)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(spans)]


def _scan_batches(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    compiled = [(r.kind, re.compile(r.pattern, re.ASCII), r.least, r.group) for r in rules]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [find_secrets((x.as_py() or b"").decode("utf-8", "replace"), compiled) for x in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["blob"], pa.array(found, kind)], ["blob", "spans"])


def rows_to_read(texts: DataFrame, unseen: DataFrame, skipped: DataFrame) -> DataFrame:
    """The texts whose key is in ``unseen``, which are those whose key is not in ``skipped``.

    Only the shorter list is joined, so neither a first scan nor one of a mostly
    known corpus has to move the texts.
    """
    if unseen.count() < skipped.count():
        return texts.join(unseen, "key", "left_semi")
    return texts.join(skipped, "key", "left_anti")


def scan_documents(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return (doc_id, blob, spans), one row per document, and bring the ledger up to date.

    ``ledger_path`` is a Parquet folder that all executors share; the first scan
    makes it.  Null texts count as empty.  One scan of a ledger runs at a time.
    """
    ship_code_by_value()
    spark, version = docs.sparkSession, rules_version(rules)
    scratch = Scratch(spark, "secrets")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    versions = scratch.write(texts.select("doc_id", "blob"), "versions")

    if path_exists(spark, ledger_path):
        known = spark.read.schema(LEDGER).parquet(ledger_path).where(F.col("rules") == version).select("blob")
        known = known.withColumn("known", F.lit(True))
    else:
        known = spark.createDataFrame([], "blob binary, known boolean")
    # Of each unseen content the rows with the smallest doc_id are read. A doc_id may have other
    # contents besides, known or not, so a short key of both tells which rows to leave out.
    # Keys that have a row to read are never left out: equal keys only cause needless reading.
    blobs = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    key = F.xxhash64("doc_id", "blob").alias("key")
    first = scratch.write(blobs.join(known, "blob", "left").where("known IS NULL").select("blob", key), "unseen")
    keys = versions.select(key).distinct()
    skipped = scratch.write(keys.join(first, "key", "left_anti"), "skipped")
    unseen = rows_to_read(texts.withColumn("key", key), first.select("key"), skipped).select("blob", "text")
    scanned = unseen.mapInArrow(partial(_scan_batches, rules=rules), f"blob binary, spans {SPANS}")
    # Rows that repeat a doc_id and its text were read more than once, and equal keys may bring known contents.
    scanned = scanned.join(first, "blob", "left_semi").dropDuplicates(["blob"])
    scanned.withColumn("rules", F.lit(version)).write.mode("append").parquet(ledger_path)

    ledger = spark.read.schema(LEDGER).parquet(ledger_path).where(F.col("rules") == version)
    found = ledger.where(F.size("spans") > 0).select("blob", "spans")
    return versions.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")


def span_digests(scanned: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return the count of each kind per document and the spans as text, with their SHA-256."""
    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = (_count_kind(rule.kind) for rule in rules)
    return scanned.select(
        "doc_id", *counts, F.sha2(joined.cast("binary"), 256).alias("base_sha256"), joined.alias("spans")
    )


def mask_secrets(text: str, spans: list[dict], mask: str) -> str:
    """Put ``mask`` in the place of every span; spans that overlap get one."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], mask]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def redact_secrets(
    docs: DataFrame, ledger_path: str, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Return all documents, with the secrets in their texts masked and ``n_chars`` brought up to date.

    Texts without secrets stay as they are, null ones included.
    """
    found = scan_documents(docs, ledger_path, rules).where(F.size("spans") > 0).select("blob", "spans").distinct()
    found = Scratch(docs.sparkSession, "redact").write(found, "found").withColumnRenamed("blob", "_blob")

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([mask_secrets(text, each, mask) for text, each in zip(texts, spans)])

    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text").alias("text"))
    own = own.withColumn("_blob", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    clean = own.join(found, "_blob", "left_anti")
    dirty = own.join(found, "_blob").select("row", masked("text", "spans").alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast("long")
    whole = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    masked_rows = dirty.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
    return clean.select(*whole).union(masked_rows)
