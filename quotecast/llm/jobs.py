"""Corpus jobs over the tables of a data folder, with production parameters.

Each job takes the session and a folder holding ``documents``, ``labels`` and
``embeddings``, and returns its operator's result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.llm import (
    bpe,
    embedding_dedup,
    infilling,
    mixing,
    piece_bpe,
    quality,
    resampling,
    secrets,
    simhash,
    token_counts,
    token_files,
    topk,
    toxicity,
)
from quotecast.session import new_work_dir
from quotecast.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 3-word shingles differ in at most 2 bits."""
    return simhash.near_duplicate_texts(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to one and a half times the corpus, no source more than twice."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_repeats=2)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with a byte-level BPE vocabulary and decode the ids again."""
    ranks = bpe.tokenizer_file("byte_bpe_50k.tiktoken")
    return bpe.encoding_digests(bpe.encode_and_decode(read_table(spark, data_dir, "documents"), ranks))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every text and mark those beyond a context of 4,096."""
    model = bpe.tokenizer_file("piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), model, limit=4096)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, access keys and long hexadecimal keys in every text, with a new ledger."""
    ledger = new_work_dir(spark, "secret-ledger")
    return secrets.span_digests(secrets.scan_documents(read_table(spark, data_dir, "documents"), ledger))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as files of equal-length token sequences and read them back."""
    folder = new_work_dir(spark, "token-files")
    documents = read_table(spark, data_dir, "documents")
    index = token_files.write_token_files(documents, folder, bpe.tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(index, folder)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 highest inner products of every twentieth vector with all others, in 64ths."""
    vectors = topk.scaled_components(read_table(spark, data_dir, "embeddings"), scale=64)
    return topk.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors of each label whose cosine is 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.98)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document by a model of its ratings, and mark those to keep."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return quality.score_quality(documents, model, least_grade=1)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate the offending words."""
    return toxicity.held_out_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with a SentencePiece model, begin and end included, and decode the ids again."""
    return piece_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), bpe.tokenizer_file("piece_bpe_32k.model"))


def resample_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble those of the benchmark texts."""
    documents, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resampling.resample(documents, target, percent=10, seed=2024)


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn every text into a fill-in-the-middle example, cut between lines, and restore it."""
    examples = infilling.fill_in_middle(read_table(spark, data_dir, "documents"), seed=7)
    return infilling.example_digests(infilling.restore(examples))
