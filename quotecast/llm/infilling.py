"""Fill-in-the-middle examples: move the middle of a text behind its prefix and suffix.

A text is a sequence of units, such as lines.  Counting the units gives the two
places to cut at, and a pattern made for the row takes exactly that many: the
possessive groups ``(?:unit){a}+`` and ``(?:unit){b-a}+`` never give a unit back, so
one match of the whole text, in linear time, yields prefix, middle and suffix.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = r"[^\n]*\n|[^\n]+"
MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle


def _draws(seed: int, count: int) -> list[Column]:
    """Whole numbers from 0 to 2**32 - 1 that depend on the seed and the doc_id alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def _any_marker(markers: tuple[str, str, str]) -> str:
    return "|".join(map(re.escape, markers))


def _arranged(markers: tuple[str, str, str], groups: str) -> str:
    """Replacement text that puts the pattern's groups in the given order, each behind its marker."""
    quoted = {group: marker.replace("\\", r"\\").replace("$", r"\$") for group, marker in zip("132", markers)}
    return "".join(f"{quoted[group]}${group}" for group in groups)


def fill_in_middle(
    docs: DataFrame,
    seed: int,
    unit: str = LINES,
    markers: tuple[str, str, str] = MARKERS,
    percent: int = 100,
    suffix_first_percent: int = 50,
) -> DataFrame:
    """Return (doc_id, n, form, output), one row per row of ``docs``.

    ``n`` counts the units of the whole text and ``output`` is the example.  In form
    ``psm`` it holds prefix, suffix and middle in this order, in form ``spm`` the
    suffix comes first.  ``percent`` of the texts are changed, and of these
    ``suffix_first_percent`` take the form ``spm``.  Texts left as they are have the
    form ``plain``: so have empty and null texts (which come out empty) and texts
    that hold a marker, as they could not be restored.

    The cuts depend on ``seed`` and the doc_id only, so rows that repeat a doc_id are
    cut alike if their texts are equal; a null doc_id counts as empty text.  Bytes that
    are not UTF-8 become U+FFFD.  ``unit`` is a regular expression without capturing
    groups whose matches, one after the other, make up any text.
    """
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    one, other, change, suffix_first = _draws(seed, 4)
    plain = (F.col("text") == "") | F.col("text").rlike(_any_marker(markers)) | (change % 100 >= percent)
    form = F.when(plain, "plain").when(suffix_first % 100 < suffix_first_percent, "spm").otherwise("psm")
    counted = docs.select("doc_id", text.alias("text")).withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    cut = counted.select(
        "doc_id",
        "n",
        "text",
        form.alias("form"),
        F.least(one % (F.col("n") + 1), other % (F.col("n") + 1)).alias("start"),
        F.greatest(one % (F.col("n") + 1), other % (F.col("n") + 1)).alias("end"),
    )
    pattern = F.concat(
        F.lit(rf"\A((?:{unit}){{"), "start", F.lit(rf"}}+)((?:{unit}){{"), F.col("end") - F.col("start"), F.lit(r"}+)((?s:.*))\z")
    )
    order = F.when(F.col("form") == "psm", _arranged(markers, "132")).otherwise(_arranged(markers, "312"))
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return cut.select("doc_id", "n", "form", output.alias("output"))


def restore(examples: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add prefix, middle and suffix (null if plain) and ``restored``, the text that each example came from."""
    parts = F.split("output", _any_marker(markers))
    suffix_first = F.col("form") == "spm"
    changed = F.col("form") != "plain"
    split = examples.withColumn("_parts", F.when(changed, parts)).select(
        *examples.columns,
        F.when(changed, F.when(suffix_first, F.col("_parts")[2]).otherwise(F.col("_parts")[1])).alias("prefix"),
        F.when(changed, F.col("_parts")[3]).alias("middle"),
        F.when(changed, F.when(suffix_first, F.col("_parts")[1]).otherwise(F.col("_parts")[2])).alias("suffix"),
    )
    return split.withColumn("restored", F.coalesce(F.concat("prefix", "middle", "suffix"), F.col("output")))


def example_digests(restored: DataFrame) -> DataFrame:
    """Lengths and digests of restored examples, to compare them by without their texts."""
    return restored.select(
        "doc_id",
        "n",
        "form",
        F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )
