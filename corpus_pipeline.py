"""From raw documents to encoded training text, one stored table after each stage.

Each stage works on everything that the one before kept and returns the columns
of ``documents``, up to the last, which returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.llm import bpe, exact_dedup, mixing, quality, simhash
from gridpulse.llm.common import read_documents, stored, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality policy rejects."""
    return quality.keep_good_documents(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that SimHash fingerprints link."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source meets its target."""
    return mixing.take_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each text and decode it again.

    The ids are stored in between, so that no task needs a Python worker for
    each of the two steps at the same time.
    """
    tokenizer = tokenizer_file("word_bpe_49k.json")
    return bpe.decode_documents(stored(bpe.encode_documents(docs, tokenizer), "corpus-ids"), tokenizer)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
