"""SentencePiece encoding and decoding of a BPE model, by backtracking over longest matches.

At each place of a word the longest piece is tried first.  It may follow the piece
before it only if merging the characters of the two, by the model's scores, gives
these two pieces again.  Otherwise the next shorter piece is tried, and if none fits,
the place is marked as failed and the piece before it is changed.  Only one sequence of
pieces passes at every border, and it is the one that merging the whole word gives.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.pretokens import texts_by_size
from quotecast.session import ship_code_by_value

SPACE = "▁"  # stands for a space in pieces, and comes before every text
MOST_WORDS = 1_000_000  # remembered by a task before it starts anew, which bounds its memory


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model that has a piece for every byte.

    The model must leave texts as they are, but for showing spaces as U+2581 and
    adding one in front.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        if model.normalize(" ﬁ  b ") != "▁▁ﬁ▁▁b▁":
            raise ValueError(f"{model_path} changes texts before it encodes them")
        special = {k for k in range(len(model)) if model.is_control(k) or model.is_unknown(k) or model.is_byte(k)}
        self.ids = {model.id_to_piece(k): k for k in range(len(model)) if k not in special}
        self.scores = {piece: model.get_score(k) for piece, k in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        self.begin, self.end = model.bos_id(), model.eos_id()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{model_path} has pieces that reach over the end of a word")
        # A word is what merges can join: its spaces come first, and characters
        # without a piece stand alone.
        letters = "".join(map(re.escape, {letter for piece in self.ids for letter in piece} - {SPACE}))
        self._words = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|[^{SPACE}{letters}]")
        # The longest piece that starts at a place is the longest that ends there, read backwards.
        self._forwards, self._backwards = ahocorasick.Automaton(), ahocorasick.Automaton()
        for piece in self.ids:
            self._forwards.add_word(piece, piece)
            self._backwards.add_word(piece[::-1], piece)
        self._forwards.make_automaton()
        self._backwards.make_automaton()
        self._fits = lru_cache(1 << 18)(self._merge_apart)
        self._shorter = lru_cache(None)(self._next_shorter)
        self._known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text: the best score first, of equal ones the leftmost."""
        parts = list(text)
        scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -np.inf:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for k in range(max(0, at - 1), min(at + 1, len(scores))):
                scores[k] = self.scores.get(parts[k] + parts[k + 1], -np.inf)
        return parts

    def _merge_apart(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def _next_shorter(self, piece: str) -> str | None:
        return next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), None)

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word whose characters all have one."""
        straight = [piece for _, piece in self._forwards.iter_long(word)]
        if all(map(self._fits, ["", *straight], straight)):
            return straight
        # The automaton names the longest piece first; read backwards, it is the one that stays.
        longest = dict(reversed([*self._backwards.iter(word[::-1])]))
        failed = bytearray(len(word) // 8 + 1)  # one bit for each place
        found, left = [""], len(word)
        piece = longest[left - 1]
        while True:
            rest = left - len(piece)
            if self._fits(found[-1], piece) and not failed[rest >> 3] >> (rest & 7) & 1:
                found.append(piece)
                if not rest:
                    return found[1:]
                left, piece = rest, longest[rest - 1]
            elif (shorter := self._shorter(piece)) is not None:
                piece = shorter
            else:
                failed[left >> 3] |= 1 << (left & 7)
                piece = found.pop()
                left += len(piece)

    def _encode_word(self, word: str) -> bytes:
        if word[-1] in self.ids:
            ids = [self.ids[piece] for piece in self.pieces(word)]
        else:
            ids = [self.byte_ids[byte] for byte in word.encode()]
        return array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as 32-bit numbers, without begin and end; empty texts have none."""
        cut = [self._words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        unseen = set(chain.from_iterable(cut)).difference(self._known)
        if len(self._known) + len(unseen) > MOST_WORDS:
            self._known.clear()
            unseen = set(chain.from_iterable(cut))
        for word in unseen:
            self._known[word] = self._encode_word(word)
        return [b"".join(map(self._known.__getitem__, words)) for words in cut]


def _next_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


class PieceDecoder:
    """Turns token ids into text, as the library does."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        codecs.register_error("next-byte", _next_byte)  # each byte that is not UTF-8 counts by itself
        self._shown = [model.id_to_piece(k).replace(SPACE, " ").encode() for k in range(len(model))]
        for k in range(len(model)):
            if model.is_control(k):
                self._shown[k] = b""
            elif model.is_unknown(k):
                self._shown[k] = " ⁇ ".encode()
            elif model.is_byte(k):
                self._shown[k] = bytes([int(model.id_to_piece(k)[1:-1], 16)])
        self._spaced = {k for k in range(len(model)) if model.id_to_piece(k).startswith(SPACE)}

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that the encoder puts in front.

        Bytes make up characters across begin and end ids between them.
        """
        text = b"".join(map(self._shown.__getitem__, ids))
        first = next((k for k in ids if self._shown[k]), None)
        return text[first in self._spaced :].decode("utf-8", "next-byte")


def _encode_batches(batches: Iterator[pa.RecordBatch], model_path: str, begin_end: bool) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(model_path)
    begin, end = (np.array([k], np.int32).tobytes() if begin_end else b"" for k in (encoder.begin, encoder.end))
    for batch in batches:
        for rows, texts in texts_by_size(batch):
            ids = [begin + found + end for found in encoder.encode(texts)]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], ["doc_id", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    decoder = PieceDecoder(model_path)
    for batch in batches:
        texts = (decoder.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch["ids"])
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def encode_texts(docs: DataFrame, model_path: str, begin_end: bool = True) -> DataFrame:
    """Return (doc_id, ids): the token ids of every whole text, one row per row of ``docs``.

    Begin and end ids frame each text unless ``begin_end`` is false; null and empty
    texts have no others.  Bytes that are not UTF-8 count as U+FFFD.  Every executor
    reads the model from ``model_path``.
    """
    ship_code_by_value()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    encode = partial(_encode_batches, model_path=model_path, begin_end=begin_end)
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return (doc_id, ids, decoded): the text that the ids of each row stand for; null for null ids."""
    ship_code_by_value()
    ids = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    decode = partial(_decode_batches, model_path=model_path)
    return ids.mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [
            batch["doc_id"],
            pa.array([len(ids) for ids in batch["ids"]], pa.int64()),
            pa.array([hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in batch["ids"]]),
            pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in batch["decoded"]]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Return (doc_id, n_tokens, ids_sha256, decoded_sha256) of every text, encoded and decoded again.

    The ids, begin and end included, are digested as little-endian 32-bit numbers.
    Each task decodes what it has just encoded, so ids and texts never leave it.
    """
    ship_code_by_value()

    def all_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _digest_batches(_decode_batches(_encode_batches(batches, model_path, True), model_path))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(all_steps, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
