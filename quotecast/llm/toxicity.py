"""Toxic spans in texts by a linear-chain conditional random field.

The field gives every word one of two tags, toxic or clean, from hashed features
of the word (itself, its first letters, its last ones) and the tag before it.
Forward and backward passes yield each word's probability of being toxic.  A
document gets its score from the number of toxic words to expect, and runs of
probably toxic words are its offending spans.

Ratings say which documents are toxic, not which words.  The words are labelled
first: of all word beginnings that hardly occur in clean documents, those that
explain the most toxic documents are taken one by one, each for documents that
none before it explained.  Others that are clearly tied to toxic documents are
labelled as well, so that the field does not learn them as clean.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain as chained
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.pretokens import texts_by_size
from quotecast.llm.ratings import labelled_texts
from quotecast.session import ship_code_by_value

BUCKETS = 1 << 18
SPANS = "array<struct<start:int,end:int>>"
_WORD = re.compile(r"\S+")


def bare_word(word: str) -> str:
    """A word in small letters, without signs around it."""
    return word.strip(string.punctuation).lower()


def beginnings(word: str) -> list[str]:
    """The whole word (marked by a space) and its beginnings of six to three letters."""
    return [word + " ", *(word[:k] for k in range(6, 2, -1) if len(word) >= k)]


def beginning_codes(word: str) -> list[int]:
    """Five numbers for a word's beginnings, smaller for longer ones; -1 where it has none."""
    if not word:
        return [-1] * 5
    codes = [-1] * 5
    for part in beginnings(word):
        place = 0 if part[-1] == " " else 7 - len(part)
        codes[place] = place << 32 | zlib.crc32(part.encode("utf-8", "replace"))
    return codes


def word_features(word: str) -> list[int]:
    """Hashed features of a bare word; the empty one, which all share, tells how rare toxic words are."""
    parts = ["", *beginnings(word), f"~{word[-3:]}"]
    return [zlib.crc32(part.encode("utf-8", "replace")) % BUCKETS for part in parts]


class Chain(NamedTuple):
    """Weights of the field and of the score that documents get from it.

    ``words`` are the features' weights for toxic against clean; ``moves`` holds
    the factor of each pair of neighbouring tags, ``start`` the odds that a text
    begins toxic.  ``slope`` and ``level`` turn the expected number of toxic words
    into a score.
    """

    words: np.ndarray
    moves: np.ndarray
    start: float
    slope: float = 1.0
    level: float = 0.0


class WordOdds(dict):
    """Odds of being toxic that each word has by itself, for at most ``most`` words at a time."""

    def __init__(self, weights: np.ndarray, most: int = 500_000):
        super().__init__()
        self._weights, self._most = weights.tolist(), most  # plain numbers add up faster for a few features

    def __missing__(self, word: str) -> float:
        if len(self) >= self._most:
            self.clear()
        total = sum(map(self._weights.__getitem__, word_features(bare_word(word))))
        odds = self[word] = math.exp(min(max(total, -60.0), 60.0))
        return odds


def toxic_odds(odds: np.ndarray, lengths: np.ndarray, chain: Chain) -> np.ndarray:
    """Odds of each word being toxic given its whole text.

    ``odds`` has a row per position and a column per text, the longest texts
    first, so that the texts that reach a position are always the first columns.
    The forward pass keeps the odds of both tags given the words so far, the
    backward pass those of the words behind.
    """
    (cc, ct), (tc, tt) = chain.moves  # from clean or toxic, to clean or toxic
    active = np.searchsorted(-lengths, -np.arange(len(odds)), "left")
    ahead = np.empty_like(odds)
    for at in range(len(odds)):
        n = active[at]
        if at:
            before = ahead[at - 1, :n]
            ahead[at, :n] = odds[at, :n] * (ct + tt * before) / (cc + tc * before)
        else:
            ahead[at, :n] = odds[at, :n] * chain.start
    behind = np.ones(odds.shape[1])
    for at in range(len(odds) - 2, -1, -1):
        n = active[at + 1]
        after = odds[at + 1, :n] * behind[:n]
        behind[:n] = (tc + tt * after) / (cc + ct * after)
        ahead[at, :n] *= behind[:n]
    return ahead


def tag_odds(texts: list[np.ndarray], chain: Chain) -> list[np.ndarray]:
    """Each word's probability of being toxic, for texts given as the odds of their words.

    Texts of similar length are tagged together.
    """
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    found: list[np.ndarray] = [np.empty(0)] * len(texts)
    start = 0
    while start < len(order) and len(texts[order[start]]):
        longest = len(texts[order[start]])
        end = start + 1
        while end < len(order) and 2 * len(texts[order[end]]) >= longest:
            end += 1
        some = order[start:end]
        odds = np.ones((longest, len(some)))
        for column, k in enumerate(some):
            odds[: len(texts[k]), column] = texts[k]
        marginal = toxic_odds(odds, np.array([len(texts[k]) for k in some]), chain)
        for column, k in enumerate(some):
            own = marginal[: len(texts[k]), column]
            found[k] = own / (1 + own)
        start = end
    return found


def contexts(texts: list[np.ndarray], parts: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each sorted name, after how many different words it occurs in the texts.

    Copies of a text repeat their contexts, so they say no more than one of them.
    """
    named = np.isin(parts, names)
    holds = named.any(axis=1)
    pairs = []
    for text in texts:
        at = np.flatnonzero(holds[text])  # few of all words
        pairs.append(np.stack([text[at], np.where(at > 0, text[at - 1], -1)]))
    word, before = np.unique(np.concatenate(pairs, axis=1), axis=1)
    rows, places = np.nonzero(named[word])
    found = np.stack([np.searchsorted(names, parts[word[rows], places]), before[rows]])
    return np.bincount(np.unique(found, axis=1)[0], minlength=len(names))


def tied_to_toxic(hits: np.ndarray, misses: np.ndarray, share: float, most_by_chance: float = 0.01) -> np.ndarray:
    """Which names are in toxic texts too often for chance.

    ``hits`` and ``misses`` count toxic and clean finds, ``share`` is that of the toxic
    texts.  At most ``most_by_chance`` names are to be expected by chance (Chernoff's bound).
    """
    count = np.maximum(1, hits + misses)
    part = hits / count
    with np.errstate(divide="ignore", invalid="ignore"):
        other = np.where(part < 1, (1 - part) * np.log((1 - part) / (1 - share)), 0.0)
        distance = part * np.log(np.maximum(part, 1e-300) / share) + other
    return (part > share) & (len(hits) * np.exp(-count * distance) <= most_by_chance)


def telling_beginnings(
    texts: list[np.ndarray], parts: np.ndarray, toxic: np.ndarray, least_texts: int = 3, most_clean: float = 0.001
) -> np.ndarray:
    """Beginnings that explain toxic texts.

    ``texts`` are the numbers of their words, ``parts`` has a row of hashed
    beginnings per word, the whole word first and then from long to short.  One
    that more than ``most_clean`` of the clean texts have is no explanation, nor
    one for fewer than ``least_texts`` texts that no other explains, unless it is
    tied to toxic texts beyond chance.
    """
    own = [np.unique(parts[np.unique(text)]) for text, bad in zip(texts, toxic) if bad]
    names, counts = np.unique(np.concatenate(own), return_counts=True)
    names = names[(counts >= least_texts) & (names >= 0)]
    clean = np.zeros(len(names), np.int64)
    for text, bad in zip(texts, toxic):
        if not bad:
            clean += np.isin(names, parts[np.unique(text)])
    rare = clean <= most_clean * max(1, (~toxic).sum())
    names, clean = names[rare], clean[rare]
    if not len(names):
        return names
    tied = names[tied_to_toxic(contexts([t for t, bad in zip(texts, toxic) if bad], parts, names), clean, toxic.mean())]
    # Of equally telling ones the longest says most: codes are numbered from long to short.
    texts_of = [np.flatnonzero(np.isin(names, some)) for some in own]
    counts = np.bincount(np.concatenate(texts_of), minlength=len(names))
    still, chosen = list(range(len(own))), []
    while counts.max() >= least_texts:
        best = int(counts.argmax())
        chosen.append(names[best])
        for k in [k for k in still if best in texts_of[k]]:
            counts[texts_of[k]] -= 1
            still.remove(k)
    return np.union1d(np.array(chosen, np.int64), tied)


def fit_chain(words: list[str], segments: np.ndarray, tags: np.ndarray, steps: int = 100) -> Chain:
    """Fit the field to labelled segments of equal length by gradient steps.

    ``segments`` holds positions in ``words``, a column per segment; ``tags`` is 1
    where a word is toxic.  The gradient of the likelihood is the difference
    between what the labels say and what the field expects.
    """
    seen, place = np.unique(segments, return_inverse=True)
    segments = place.reshape(segments.shape)
    features = [word_features(bare_word(words[k])) for k in seen]
    rows = np.repeat(np.arange(len(seen)), [len(f) for f in features])
    columns = np.fromiter(chained.from_iterable(features), np.int64, len(rows))
    length, count = segments.shape
    weights, moves, begin = np.zeros(BUCKETS), np.zeros((2, 2)), 0.0
    past, past_moves, past_begin = np.full(BUCKETS, 1e-12), np.full((2, 2), 1e-12), 1e-12
    lengths = np.full(count, length)
    kinds = np.stack([1 - tags, tags])
    labelled = np.einsum("alc,blc->ab", kinds[:, :-1], kinds[:, 1:]) / count
    for _ in range(steps):
        total = np.clip(np.bincount(rows, weights[columns], len(seen)), -60, 60)
        odds = np.exp(total)[segments]
        chain = Chain(weights, np.exp(moves), float(np.exp(begin)))
        marginal = toxic_odds(odds, lengths, chain)
        marginal = marginal / (1 + marginal)
        # Expected pairs of tags: the marginals of neighbours and the factor that ties them.
        pair = expected_pairs(odds, marginal, chain)
        miss = (marginal - tags) / count
        by_word = np.bincount(segments.ravel(), miss.ravel(), len(seen))
        slope = np.bincount(columns, by_word[rows], BUCKETS) + 1e-7 * weights
        slope_moves = pair.sum(axis=(2, 3)) / count - labelled + 1e-4 * moves
        slope_begin = miss[0].sum() + 1e-4 * begin
        past += slope**2
        past_moves += slope_moves**2
        past_begin += slope_begin**2
        weights = weights - 1.0 * slope / np.sqrt(past)
        moves = moves - 0.1 * slope_moves / np.sqrt(past_moves)
        begin = begin - 0.1 * slope_begin / np.sqrt(past_begin)
    return Chain(weights, np.exp(moves), float(np.exp(begin)))


def expected_pairs(odds: np.ndarray, marginal: np.ndarray, chain: Chain) -> np.ndarray:
    """Probability of each pair of neighbouring tags: [from, to, position, segment]."""
    (cc, ct), (tc, tt) = chain.moves
    ahead = np.empty_like(odds)
    ahead[0] = odds[0] * chain.start
    for at in range(1, len(odds)):
        ahead[at] = odds[at] * (ct + tt * ahead[at - 1]) / (cc + tc * ahead[at - 1])
    before = ahead[:-1]
    toxic_next, clean_next = marginal[1:], 1 - marginal[1:]
    # Given the next tag, only the words so far decide the tag before it.
    from_toxic, to_clean = tt * before / (ct + tt * before), tc * before / (cc + tc * before)
    from_clean_tag = [clean_next * (1 - to_clean), toxic_next * (1 - from_toxic)]
    return np.array([from_clean_tag, [clean_next * to_clean, toxic_next * from_toxic]])


def _expected_words(marginals: Iterable[np.ndarray]) -> np.ndarray:
    """Logarithm of the expected number of toxic words, among those that are toxic rather than clean.

    The others are left out: in a long text even tiny probabilities add up.
    """
    return np.log(np.array([p[p >= 0.5].sum() for p in marginals]) + 0.1)


def fit_documents(
    marginals: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, steps: int = 50
) -> tuple[float, float]:
    """Logistic regression of the documents' labels on their expected number of toxic words."""
    inputs = np.stack([_expected_words(marginals), np.ones(len(marginals))], axis=1)
    weights = np.zeros(2)
    importance = importance / importance.sum()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -60, 60)))
        slope = inputs.T @ (importance * (chance - toxic)) + 1e-3 * weights
        curve = (inputs * (importance * chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def number_words(contents: pa.ChunkedArray) -> tuple[list[np.ndarray], list[str]]:
    """Texts as the numbers of their words, which keeps them small in memory, and the words."""
    numbers = {"": 0}
    texts = []
    for content in contents:
        split = (content.as_py() or b"").decode("utf-8", "replace").split()
        texts.append(np.array([numbers.setdefault(word, len(numbers)) for word in split], np.int32))
    return texts, list(numbers)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    most_per_label: int = 3000,
    most_bytes: int = 1 << 16,
    segment_words: int = 32,
    most_segments: int = 20_000,
) -> Chain | None:
    """Learn from at most ``most_per_label`` toxic and as many clean documents.

    ``labels`` has (doc_id, toxic).  None without documents of both kinds.  The
    sample is bounded, whatever the corpus holds: texts over ``most_bytes`` are
    not in it, and the field learns from at most ``most_segments`` segments.
    """
    sample = labelled_texts(docs, labels, F.col("toxic"), most_per_label, most_bytes).toArrow().sort_by("doc_id")
    toxic = sample["label"].to_numpy() > 0 if len(sample) else np.zeros(0, bool)
    if not toxic.any() or toxic.all():
        return None
    texts, words = number_words(sample["text"])
    parts = np.array([beginning_codes(bare_word(word)) for word in words])
    marked = np.isin(parts, telling_beginnings(texts, parts, toxic)).any(axis=1)

    cut = [
        (text[k : k + segment_words], bad)
        for text, bad in zip(texts, toxic)
        for k in range(0, len(text), segment_words)
    ]
    hit = np.array([bad and marked[some].any() for some, bad in cut])
    half = most_segments // 2
    used = []
    for group in (np.flatnonzero(hit), np.flatnonzero(~hit)):
        used += [cut[k] for k in group[:: max(1, -(-len(group) // half))]]
    segments = np.zeros((segment_words, len(used)), np.int32)
    tags = np.zeros((segment_words, len(used)))
    for column, (some, bad) in enumerate(used):
        segments[: len(some), column] = some
        tags[: len(some), column] = marked[some] & bad
    chain = fit_chain(words, segments, tags)
    known = WordOdds(chain.words)
    odds = np.array([known[word] for word in words])
    slope, level = fit_documents(tag_odds([odds[text] for text in texts], chain), toxic, sample["weight"].to_numpy())
    return chain._replace(slope=slope, level=level)


def toxic_spans(text: str, probabilities: np.ndarray, least: float = 0.5) -> list[dict]:
    """Code points from the first to the last of neighbouring toxic words."""
    spans, last = [], -2
    for number, word in enumerate(_WORD.finditer(text)) if (probabilities >= least).any() else ():
        if probabilities[number] >= least:
            if number == last + 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = number
    return spans


def score_toxicity(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """Return (doc_id, score, spans), one row per document, from the text alone.

    Texts without words, null ones included, have no toxic words and score like
    any other text without them.  Without a trained chain every score is 0.
    """
    ship_code_by_value()
    if chain is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(SPANS).alias("spans"))
    # As many weights as there are buckets; a plain tuple needs no import to be read.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(chain))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Chain(*shared.value)
        known = WordOdds(model.words)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for rows, texts in texts_by_size(batch, 8 << 20):
                words = (text.split() for text in texts)
                marginals = tag_odds([np.fromiter(map(known.__getitem__, w), float, len(w)) for w in words], model)
                points = np.clip(model.slope * _expected_words(marginals) + model.level, -60, 60)
                spans = [toxic_spans(text, p) for text, p in zip(texts, marginals)]
                scores = pa.array(1 / (1 + np.exp(-points)))
                yield rows.drop_columns("text").append_column("score", scores).append_column("spans", pa.array(spans, kind))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(score, f"doc_id long, score double, spans {SPANS}")


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its doc_id, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def held_out_scores(docs: DataFrame, labels: DataFrame, **sample: int) -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    Returns (doc_id, held_out, score, predicted, spans).
    """
    chain = train_chain(docs, labels.where(~is_held_out(F.col("doc_id"))), **sample)
    return score_toxicity(docs, chain).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
