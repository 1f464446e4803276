"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

BPE gives every prefix of a byte string exactly one last token.  Storing it for
each prefix yields the encoding of the whole string, and of all its prefixes, by
walking back from the end.  A token can follow the last token of a shorter
prefix when the merges that form the two would never have joined bytes across
their border.  Appending bytes leaves the stored prefixes as they are, and an
edit changes only those behind it.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.pretokens import WordCache, texts_by_size
from quotecast.session import ship_code_by_value

# The public split pattern of this family of vocabularies: contractions, words,
# numbers and signs, each with a leading space, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks (ids) from a file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes byte strings with the ranks of a vocabulary that has every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._apart: dict[int, bool] = {}
        self._recent: tuple[bytes, list[int]] = b"", []

    def _merge_below(self, token: bytes, limit: int) -> list[bytes]:
        """Merge the bytes of a token with all merges of a lower rank than ``limit``."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[k] + parts[k + 1], limit), k) for k in range(len(parts) - 1))
            if rank >= limit:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge forms this one; None if merges never form it."""
        if token not in self._halves:
            parts = self._merge_below(self.tokens[token], token)
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens.

        It looks back in time: undo the later of the two tokens' merges, and see
        whether the pieces that then met at the border would have merged sooner.
        Of equal merges the left one comes first.
        """
        key = left << 32 | right
        if key not in self._apart:
            self._apart[key] = self._never_merged(left, right)
        return self._apart[key]

    def _never_merged(self, left: int, right: int) -> bool:
        before = len(self.ranks) + 1
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], before) < before:
                return False
            if len(self.tokens[left]) > 1 and (left > right or len(self.tokens[right]) == 1):
                before, left = left, self.halves(left)[1]
            elif len(self.tokens[right]) > 1:
                before, right = right + 1, self.halves(right)[0]
            else:
                return True

    def last_tokens(self, text: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``text``, from one byte on.

        ``known`` are those of its first prefixes, from an earlier call.
        """
        last = list(known or ())
        for end in range(len(last) + 1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(text[start:end])
                if token is None or end - start > 1 and self.halves(token) is None:
                    continue
                if not start or self.stay_apart(last[start - 1], token):
                    last.append(token)
                    break
        return last

    def edit(self, text: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace text[start:end] and compute only the prefixes that reach behind ``start``."""
        changed = text[:start] + new + text[end:]
        return changed, self.last_tokens(changed, last[:start])

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding of the whole text from the last tokens of its prefixes."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text; a piece that is a token is that token.

        Prefixes that the piece before had as well are not computed again, so
        sorted pieces cost least.
        """
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        before, last = self._recent
        shared = next((k for k, (a, b) in enumerate(zip(before, piece)) if a != b), min(len(before), len(piece)))
        last = self.last_tokens(piece, last[:shared])
        self._recent = piece, last
        return self.walk_back(last)


def _encode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str, pattern: str) -> Iterator[pa.RecordBatch]:
    encoder, split = PrefixEncoder(read_ranks(ranks_path)), regex.compile(pattern)

    def encode_word(word: str) -> bytes:
        ids = [i for piece in split.findall(word) for i in encoder.encode(piece.encode())]
        return array("i", ids).tobytes()

    def encode_words(words: list[str]) -> list[bytes]:
        found = {word: encode_word(word) for word in sorted(words)}
        return [found[word] for word in words]

    words = WordCache(encode_words)
    for batch in batches:
        for rows, texts in texts_by_size(batch):
            ids = words.encode(texts)
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends), values)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], ["doc_id", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    for batch in batches:
        texts = (b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) for x in batch["ids"])
        yield batch.append_column("decoded", pa.array(texts, pa.binary()))


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return (doc_id, ids): the token ids of every whole text, without special tokens.

    Null and empty texts have no ids.  Bytes that are not UTF-8 count as U+FFFD.
    Every executor reads the vocabulary from ``ranks_path``.
    """
    ship_code_by_value()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    encode = partial(_encode_batches, ranks_path=ranks_path, pattern=pattern)
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for."""
    ship_code_by_value()
    decode = partial(_decode_batches, ranks_path=ranks_path)
    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return (doc_id, ids, decoded): ``encode_texts`` and ``decode_ids`` in one pass.

    Each task decodes the ids it has just made, so they move between processes
    once and a core needs one Python worker instead of two.
    """
    ship_code_by_value()

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(_encode_batches(batches, ranks_path, pattern), ranks_path)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(both, "doc_id long, ids array<int>, decoded binary")


def encoding_digests(decoded: DataFrame) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256) to compare encodings by."""
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
