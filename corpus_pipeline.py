"""From raw documents to the token ids of a training mix.

Five stages, each over all documents that the one before kept: documents of low
quality go, one of each group of near-duplicates stays, secrets are masked, the
sources are mixed to their target weights, and the mix is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm import bpe, mixing, quality, secrets, simhash
from quotecast.llm.staging import Scratch
from quotecast.session import new_work_dir
from quotecast.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably below the rating 1, by a model of the ratings in ``labels``."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model, least_grade=1)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most 2 bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords and keys; every document stays."""
    return secrets.redact_secrets(docs, new_work_dir(spark, "secret-ledger"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its share of the mix; documents taken twice come twice."""
    return mixing.mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_repeats=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix, with the checksum of the decoded ids to compare the texts with."""
    ranks = bpe.tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = bpe.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name)
    return docs
