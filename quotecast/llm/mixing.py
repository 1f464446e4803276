"""Mixing sources to target weights by an exact budget of words per source.

Documents get hash-random keys and are range-sorted by source and key.  Prefix
sums of their sizes, computed over all partitions at once, show where each
source's budget ends.  That leaves one row per source, its cut: how often every
document is taken, and the document at which one more pass stops.  Whether a
document is in the mix then follows from its own row and its source's cut, so
texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.staging import Scratch
from quotecast.llm.totals import running_totals

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def source_targets(
    scratch: Scratch, sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float
) -> DataFrame:
    """Return (source, source_size, start, target) from the sizes of all documents.

    Sources in code-point order, null last, take the ``weights`` in turn.  They
    divide ``share`` times the words of the corpus by weight, but none gets more
    than ``max_repeats`` times its own words; what is above that goes to the
    others by weight.  ``start`` is the number of words in all sources before.
    """
    by_name = [F.col("source").asc_nulls_last()]
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    ranked = running_totals(scratch, sources, by_name, "one", "rank")
    ranked = running_totals(scratch, ranked, by_name, "source_size", "until")
    turn = (F.col("rank") - 1) % len(weights) + 1
    ranked = scratch.write(
        ranked.select(
            "source",
            "source_size",
            (F.col("until") - F.col("source_size")).alias("start"),
            F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")).alias("weight"),
            (F.col("source_size") * float(max_repeats)).alias("most"),
        ),
        "sources",
    )
    # Words per unit of weight: raised until the sources at their limit leave nothing over.
    level, total = 0.0, share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        at_limit = F.col("most") <= F.col("weight") * level
        limited, weight = ranked.agg(
            F.sum(F.when(at_limit, F.col("most")).otherwise(0.0)),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))),
        ).first()
        higher = (total - limited) / weight if weight else level
        if higher <= level:
            break
        level = higher
    target = F.least("most", F.col("weight") * level)
    return ranked.select("source", "source_size", "start", target.alias("target"))


def mix_cuts(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents' sizes (doc_id, source, size) and one cut per source."""
    scratch = Scratch(docs.sparkSession, "mix")
    sizes = scratch.write(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = scratch.write(source_targets(scratch, sizes, weights, share, max_repeats), "targets")
    # Rows that repeat a doc_id share a key, so they are one step of the prefix sums.
    steps = sizes.groupBy("source", _random_key(seed).alias("key"), "doc_id").agg(F.sum("size").alias("size"))
    placed = running_totals(scratch, steps, [F.col("source").asc_nulls_last(), F.col("key"), F.col("doc_id")], "size")
    named = targets.withColumnRenamed("source", "of").where("source_size > 0").withColumns(
        {
            "passes": F.floor(F.col("target") / F.col("source_size")),
            "rest": F.floor("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size"),
        }
    )
    until = F.col("running_total") - F.col("start")
    last = placed.join(named, F.col("source").eqNullSafe(F.col("of"))).where(
        (until - F.col("size") <= F.col("rest")) & (F.col("rest") < until)
    )
    ends = last.select(
        "of",
        "passes",
        "key",
        F.col("doc_id").alias("last_id"),
        F.col("size").alias("last_size"),
        (F.col("rest") - until + F.col("size")).alias("last_words"),
    )
    cuts = targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return sizes, scratch.write(cuts.select(F.col("source").alias("of"), F.struct("*").alias("cut")), "cuts")


def _cut_words(seed: int, size: str) -> tuple[Column, Column]:
    """Whole passes over a document, and its words in the pass that the budget ends.

    The document's row also has ``cut``, the struct of its source's cut, which is
    null for a source without words.
    """
    here, last = F.struct(_random_key(seed), F.col("doc_id")), F.struct("cut.key", "cut.last_id")
    # Integer division keeps this exact; rows with one doc_id share the last step.
    partly = F.expr(f"CASE WHEN cut.last_size > 0 THEN {size} * cut.last_words DIV cut.last_size ELSE 0 END")
    rest = F.when(here < last, F.col(size)).when(here.eqNullSafe(last), partly).otherwise(0)
    return F.coalesce("cut.passes", F.lit(0)), F.when(F.col("cut.passes").isNotNull(), rest).otherwise(0)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, taken), one row per document.

    ``taken`` is the number of words that the mix takes of the document, repeats
    counted; over a source it adds up to the target, rounded down.  Null and
    blank texts have size 0 and nothing is taken of them.  Rows that repeat a
    doc_id are cut alike.  The same documents give the same mix in every run.
    """
    sizes, cuts = mix_cuts(docs, weights, share, max_repeats, seed)
    joined = sizes.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    passes, rest = _cut_words(seed, "size")
    taken = (passes * F.col("size") + rest).cast("long").alias("taken")
    return joined.select("doc_id", "source", "size", "cut.source_size", "cut.target", taken)


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the documents of the mix, with the columns of ``docs``.

    A document comes once for each time it is taken whole.  The one at which a
    source's budget ends comes once more with its text (and ``n_chars``, where
    there is one) cut after its last word in the budget.  Documents that the mix
    leaves out, and those without words, are gone.
    """
    _, cuts = mix_cuts(docs, weights, share, max_repeats, seed)
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    own = docs.select(row, "doc_id", "source", word_count(F.col("text")).alias("size"))
    passes, rest = _cut_words(seed, "size")
    copies = F.concat(F.array_repeat("size", passes.cast("int")), F.array(rest.cast("long")))
    taken = own.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", F.explode(F.filter(copies, lambda n: n > 0)).alias("words")
    )
    is_cut, text = F.col("words") < F.col("size"), F.col("row.text")
    words = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    upto = F.array_join(F.slice(words, 1, F.col("words").cast("int")), "")
    changed = {"text": F.when(is_cut, upto).otherwise(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(is_cut, F.length(upto).cast("long")).otherwise(F.col("row.n_chars"))
    return taken.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
