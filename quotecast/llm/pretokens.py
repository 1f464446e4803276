"""Cutting a text where no token of a byte-level BPE vocabulary can cross.

The tokenisers split a text into words with their leading space before they
merge bytes.  Cutting at some of the same places keeps the token ids and lets
frequent words be encoded once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

# Python counts a few more characters as white space than the tokenisers do,
# so what is no white space here is none there either.
_AMONG_SPACES = re.compile(r"\s (?!\S)")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \n])")

# By its last two bytes, whether a character may be white space; and by its first byte.
_ENDS_SPACE, _STARTS_SPACE = np.zeros((256, 256), bool), np.zeros(256, bool)
for _space in (chr(k).encode() for k in range(0x3001) if chr(k).isspace()):
    _ENDS_SPACE[_space[-2] if len(_space) > 1 else slice(None), _space[-1]] = True
    _STARTS_SPACE[_space[0]] = True


def words_with_space(text: str) -> list[str]:
    """Parts of ``text`` that tokenise on their own; joined they give the text.

    A space belongs to the word after it.  Only a run of white space that ends in
    a space before more white space is no such place, so texts that hold one are
    cut before each run instead.
    """
    if _AMONG_SPACES.search(text):
        return _BEFORE_SPACE.split(text)
    first, *rest = text.split(" ")
    parts = [" " + word for word in rest]
    return [first, *parts] if first else parts


def word_starts(content: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes where a text can be cut into parts that tokenise on their own.

    They lie before a space or line end that follows a word, and behind a single line
    end between two words.
    """
    gaps = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    gaps = gaps[gaps > 0]
    gaps = gaps[~_ENDS_SPACE[content[gaps - 2], content[gaps - 1]]]
    words = gaps[(content[gaps] == ord("\n")) & (gaps + 1 < len(content))] + 1
    return np.concatenate([gaps, words[~_STARTS_SPACE[content[words]]]])


class WordCache:
    """Encodes texts by their words, each word once as long as it is remembered.

    ``encode_words`` gives the ids of each word as bytes.  The cache starts anew
    beyond ``most`` words, which bounds its memory.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], most: int = 1_000_000):
        self._encode_words, self._most = encode_words, most
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        texts = [words_with_space(text) for text in texts]
        words = set(chain.from_iterable(texts))
        if len(self._known) + len(words) > self._most:
            self._known.clear()
        unseen = list(words.difference(self._known))
        self._known.update(zip(unseen, self._encode_words(unseen)))
        return [b"".join(map(self._known.__getitem__, words)) for words in texts]


def texts_by_size(batch: pa.RecordBatch, most_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch and their texts (column ``text``, as bytes), about ``most_bytes`` at a time.

    Null texts are empty; bytes that are not UTF-8 become U+FFFD.
    """
    texts, held, start = [], 0, 0
    for row, text in enumerate(batch["text"]):
        content = text.as_py() or b""
        texts.append(content.decode("utf-8", "replace"))
        held += len(content)
        if held >= most_bytes:
            yield batch.slice(start, row + 1 - start), texts
            texts, held, start = [], 0, row + 1
    if texts:
        yield batch.slice(start), texts
