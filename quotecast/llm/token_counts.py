"""Token counts of whole texts, computed in even batches without keeping ids."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.session import ship_code_by_value

# No piece of the vocabulary reaches from a word over the space behind it, and
# the tokeniser puts a space (shown as U+2581) before every text.  So a text can
# be cut at a single space, which the cut removes and the tokeniser adds again.
_SAFE_SPACE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")


def cut_long_text(text: str, most_chars: int) -> list[str]:
    """Cut a text into parts of about ``most_chars`` whose token counts add up to its own."""
    parts, start = [], 0
    while len(text) - start > most_chars and (space := _SAFE_SPACE.search(text, start + most_chars - 1)):
        parts.append(text[start : space.start()])
        start = space.end()
    return [*parts, text[start:]]


def _count_batches(
    batches: Iterator[pa.RecordBatch], model_path: str, batch_chars: int
) -> Iterator[pa.RecordBatch]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)

    def lengths(parts: list[str]) -> list[int]:
        return [len(ids) for ids in model.encode(parts, num_threads=1)]

    for batch in batches:
        counts = np.zeros(len(batch), np.int64)
        parts, rows, held = [], [], 0
        for row, text in enumerate(batch["text"]):
            for part in cut_long_text((text.as_py() or b"").decode("utf-8", "replace"), batch_chars):
                parts.append(part)
                rows.append(row)
                held += len(part)
                if held >= batch_chars:
                    np.add.at(counts, rows, lengths(parts))
                    parts, rows, held = [], [], 0
        if parts:
            np.add.at(counts, rows, lengths(parts))
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, batch_chars: int = 1 << 17) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, over_limit), one row per document.

    Tokens are those of the SentencePiece model at ``model_path``, which every
    executor reads, without begin and end tokens; ``over_limit`` marks texts with
    more than ``limit``.  Null and empty texts have none.  Each call of the
    tokeniser gets about ``batch_chars`` characters: many short texts, or a part
    of a long one.
    """
    ship_code_by_value()
    text = F.col("text").cast("binary")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), text.alias("text"))
    count = partial(_count_batches, model_path=model_path, batch_chars=batch_chars)
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
