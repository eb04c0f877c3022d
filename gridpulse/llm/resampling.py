"""Draw the documents of a corpus that resemble a target collection.

Texts are compared by their runs of one to three words, counted in hash buckets.
A bucket that holds more of the target than of the corpus raises a document's
weight. Random terms of the documents' own ids turn the weights into a sample
without replacement (Gumbel top-k).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import read_documents, row_key, select_rows, stored, whole_text
from gridpulse.llm.ordering import numbered
from gridpulse.sources.tables import table_path

#: Words are runs of digits, ASCII letters and all characters beyond ASCII. The bytes of such a
#: character, each read as one character, are word characters too.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Longer texts go through the splitter in pieces, cut between words.
PIECE_BYTES = 1 << 16


def word_splitter():
    """An untrained pre-tokeniser that returns the words of a text with their offsets."""
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)


def word_offsets(splitter, data: bytes) -> tuple[list[int], list[int]]:
    """Where the words of a text begin and end, in bytes."""
    starts, ends, at = [], [], 0
    while at < len(data):
        cut = data.find(b" ", at + PIECE_BYTES) + 1 or len(data)
        for _, (start, end) in splitter.pre_tokenize_str(data[at:cut].decode("latin-1")):
            starts.append(at + start)
            ends.append(at + end)
        at = cut
    return starts, ends


def feature_buckets(splitter, text: bytes, most_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of up to ``most_words`` words."""
    data = BETWEEN_WORDS.sub(b" ", text.lower())  # lowers A-Z only; one space is left between words
    starts, ends = word_offsets(splitter, data)
    sums = [crc32(data[a:b]) for n in range(most_words) for a, b in zip(starts, ends[n:])]
    return len(starts), np.array(sums, np.int64) % buckets


def _features(most_words: int, buckets: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = word_splitter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [feature_buckets(splitter, body, most_words, buckets) for body in part.column("body").to_pylist()]
                packed = pa.array([f.astype("<u4" if buckets > 1 << 16 else "<u2").tobytes() for _, f in found], pa.binary())
                columns = [part.column("key"), part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), packed]
                yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "n_words", "features"])

    return find


def bucketed_features(docs: DataFrame, most_words: int = 3, buckets: int = 10_000) -> DataFrame:
    """Each row's ``key``, ``doc_id``, ``n_words`` and the buckets of its features, packed as small integers."""
    rows = docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), whole_text().cast("binary").alias("body"))
    return rows.mapInArrow(_features(most_words, buckets), "key string, doc_id long, n_words long, features binary")


def _histogram(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_buffer(), "<u4" if buckets > 1 << 16 else "<u2"), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    return count


def histogram(features: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many features of all rows fall into each bucket. Tasks add up their own rows first."""
    counts = features.select("features").mapInArrow(_histogram(buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight: a smoothed log ratio in thousandths."""
    buckets = len(corpus)
    of_corpus, of_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    ratios = [(t + 1.0) * of_corpus / ((s + 1.0) * of_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weights(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype("<u4" if len(gains) > 1 << 16 else "<u2")
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), kind) for f in batch.column("features")]
            sizes, weights = pa.array(map(len, found), pa.int64()), pa.array([int(gains[f].sum()) for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.select(["key", "doc_id", "n_words"]).columns, sizes, weights], ["key", "doc_id", "n_words", "n_features", "weight"])

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, most_words: int = 3, buckets: int = 10_000) -> DataFrame:
    """Score every document and rank the ones drawn for their likeness to ``target``.

    ``target`` needs a ``text`` column. Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn: those with the
    highest scores, ties to the smaller ``doc_id``. The same seed draws the same
    documents on every run.

    Returns one row per input row: ``key`` (see ``common.row_key``), ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1;
    missing where not drawn). Missing texts have no words and weight 0. Repeated
    rows each take part; a missing id counts as empty.
    """
    features = stored(bucketed_features(docs, most_words, buckets), "resampling-features")
    wanted = bucketed_features(target.select(F.lit(0).alias("doc_id"), "text"), most_words, buckets)
    gains = bucket_gains(histogram(features, buckets), histogram(wanted, buckets))
    rows = features.mapInArrow(_weights(gains), "key string, doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    rows = stored(rows, "resampling-scores")
    enough = F.col("n_words") >= least_words
    drawn = rows.where(enough).count() * percent // 100
    ranked = numbered(rows.where(enough), F.desc("score"), F.asc("doc_id"))
    ranked = ranked.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
    return ranked.unionByName(rows.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """The drawn documents with all their columns."""
    return select_rows(docs, resample(docs, target, percent).where("rank is not null").select("key"))


def resample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents table against the benchmark texts and draw a twentieth."""
    target = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return resample(read_documents(spark, tables_dir), target).select("doc_id", "n_features", "weight", "score", "rank")
