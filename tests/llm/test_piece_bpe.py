"""The SentencePiece encoder and decoder against the library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from quotecast.llm import bpe, piece_bpe

MODEL = bpe.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    return piece_bpe.PieceEncoder(MODEL)


@pytest.fixture(scope="module")
def decoder():
    return piece_bpe.PieceDecoder(MODEL)


# Parts of words, runs of spaces, characters without a piece, and what looks like special tokens.
PARTS = ["the", " in", "ation", "er", "  ", " ", "▁", "\n", "\t", "é", "漢", "🙂", "\x00", "<s>", "<0x41>", "1", "ing", "�"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=6)), max_size=25).map("".join))
def test_ids_and_texts_equal_the_library(encoder, decoder, library, text):
    ids = np.frombuffer(encoder.encode([text])[0], np.int32).tolist()
    assert ids == library.encode(text)
    assert decoder.decode([1, *ids, 2]) == library.decode([1, *ids, 2])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(3, 258), st.integers(259, 31_999), st.just(0)), max_size=8))
def test_any_ids_decode_as_in_the_library(decoder, library, ids):
    assert decoder.decode(ids) == library.decode(ids)


def test_a_very_long_word(encoder, library):
    word = "".join("abcdetion"[k * k % 9] for k in range(200_000))
    assert np.frombuffer(encoder.encode([word])[0], np.int32).tolist() == library.encode(word)


def test_words_are_forgotten_when_there_are_too_many(monkeypatch, library):
    monkeypatch.setattr(piece_bpe, "MOST_WORDS", 3)
    encoder = piece_bpe.PieceEncoder(MODEL)
    for text in ("one two three", "two three four five", "one"):
        assert np.frombuffer(encoder.encode([text])[0], np.int32).tolist() == library.encode(text)
