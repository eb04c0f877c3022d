"""Remove long passages that occur more than once in a corpus.

Every string of ``length`` bytes is judged by where else it starts. To bring
equal strings together without moving each of them, a string belongs to the
smallest hash among the short grams inside it: equal strings agree in it.
Neighbouring strings of a text with the same smallest hash form a run. Runs
that are equal as a whole are repeated as a whole; different runs under one
hash are compared through their Burrows-Wheeler transform (``suffixes``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import read_documents, row_key, stored, whole_text
from gridpulse.llm.suffixes import repeated_starts

RUN = "a long, b long, gram long, start int, starts int, digest long, echo boolean"


def gram_hashes(data: bytes, gram: int) -> np.ndarray:
    """A 64-bit hash of each substring of ``gram`` bytes."""
    n = len(data) - gram + 1
    if gram != 64:
        return np.array([xxhash.xxh3_64_intdigest(data[i : i + gram]) for i in range(n)], dtype=np.uint64)
    codes = np.frombuffer(data, np.uint8)
    hashes = np.lib.stride_tricks.sliding_window_view(codes, 8).copy().view("<u8").ravel()
    for width in (8, 16, 32):
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + (hashes[width:] ^ (hashes[width:] >> np.uint64(29)))
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def runs_of(data: bytes, length: int, gram: int, most: int = 1000) -> list[tuple[int, int, int, int, bool]]:
    """Runs of a text: smallest hash, first start, number of starts, digest, and
    whether the gram occurs again inside, so that the run may repeat itself."""
    if len(data) < length:
        return []
    hashes = gram_hashes(data, gram)
    width = length - gram + 1
    smallest, covered = hashes, 1
    while covered < width:
        step = min(covered, width - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    bounds = [0, *(np.flatnonzero(smallest[1:] != smallest[:-1]) + 1).tolist(), len(smallest)]
    runs = []
    for first, last in zip(bounds, bounds[1:]):
        for start in range(first, last, most):
            end = min(last, start + most)
            value = smallest[start]
            echo = last - first > most or np.count_nonzero(hashes[start : end + width - 1] == value) > 1
            runs.append((int(value), start, end - start, xxhash.xxh3_64_intdigest(data[start : end + length - 1]), bool(echo)))
    return runs


def _runs(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "gram", "start", "starts", "digest", "echo"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [runs_of(t, length, gram) for t in part.column("body").to_pylist()]
                owner = np.repeat(np.arange(part.num_rows), [len(f) for f in found])
                if not len(owner):
                    continue
                gram_, start, starts, digest, echo = zip(*(run for f in found for run in f))
                signed = [np.array(v, np.uint64).view(np.int64) for v in (gram_, digest)]
                ids = [part.column(c).take(pa.array(owner)) for c in ("a", "b")]
                columns = [*ids, pa.array(signed[0]), pa.array(start, pa.int32()), pa.array(starts, pa.int32()), pa.array(signed[1]), pa.array(echo)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return find


def _compare(length: int, block_bytes: int):
    """Compare runs that arrive ordered by gram, some grams at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def result() -> pa.RecordBatch:
            found = repeated_starts([h[2] for h in held], length)
            rows = [(g, d, i, j) for (g, d, _), starts in zip(held, found) for i, j in _ranges(starts)]
            columns = list(zip(*rows)) or [[]] * 4
            types = pa.int64(), pa.int64(), pa.int32(), pa.int32()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["gram", "digest", "first", "last"])

        for batch in batches:
            for gram, digest, body in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= block_bytes and gram != held[-1][0]:
                    yield result()
                    held, size = [], 0
                held.append((gram, digest, body))
                size += len(body)
        if held:
            yield result()

    return compare


def _ranges(starts: np.ndarray) -> list[tuple[int, int]]:
    """Consecutive numbers as first and last."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[[0, *(cuts + 1)]].tolist(), starts[[*cuts, len(starts) - 1]].tolist()))


def repeated_ranges(texts: DataFrame, length: int, grams: tuple[int, ...], block_bytes: int = 1_000_000, crowd: int = 4000) -> DataFrame:
    """Ranges of starts of repeated strings: ``a``, ``b``, ``first``, ``last``.

    ``texts`` has ``body`` (binary) and the two halves ``a`` and ``b`` of its
    key. Where over ``crowd`` different runs share a gram, as around a passage
    that very many texts contain, these runs are split again by the next,
    longer gram of ``grams``. The last one is the string itself: then only equal
    strings share it, which counting settles, also where runs of one repeated
    character differ in length. So no task gets a whole crowd.
    """
    gram, *longer = grams
    runs = stored(texts.select("a", "b", "body").mapInArrow(_runs(length, gram), RUN), "passages-runs")
    kinds = runs.groupBy("gram", "digest").agg(F.count("*").alias("copies"), F.max("echo").alias("echo"), F.first(F.col("a")).alias("a"), F.first("b").alias("b"), F.first("start").alias("start"), F.first("starts").alias("starts"))
    kinds = stored(kinds, "passages-kinds")
    shared = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("echo").alias("echoes")).where("kinds > 1 or echoes")
    whole = kinds.where("copies > 1").select("gram", "digest", F.lit(0).alias("first"), (F.col("starts") - 1).alias("last"))
    if not longer:
        again = kinds.groupBy("gram").agg(F.sum(F.col("copies") * F.col("starts")).alias("times")).where("times > 1")
        found = kinds.join(again, "gram", "left_semi").select("gram", "digest", F.lit(0).alias("first"), (F.col("starts") - 1).alias("last"))
    else:
        open_ = stored(kinds.drop("echo", "copies").join(shared.select("gram", "kinds"), "gram"), "passages-open")
        body = F.expr(f"substring(body, start + 1, starts + {length - 1})")
        pieces = texts.select("a", "b", "body").join(open_, ["a", "b"]).select("gram", "digest", "kinds", body.alias("body"))
        pieces = stored(pieces, "passages-pieces")
        few = pieces.where(F.col("kinds") <= crowd).select("gram", "digest", "body").repartition("gram").sortWithinPartitions("gram")
        found = whole.union(few.mapInArrow(_compare(length, block_bytes), "gram long, digest long, first int, last int"))
        many = pieces.where(F.col("kinds") > crowd).select(F.col("gram").alias("a"), F.col("digest").alias("b"), "body")
        if not many.isEmpty():
            found = found.union(repeated_ranges(many, length, tuple(longer), block_bytes, crowd).toDF("gram", "digest", "first", "last"))
    found = stored(found, "passages-found")
    return runs.join(found, ["gram", "digest"]).select("a", "b", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                kept, removed, spans = [], [], []
                for body, ranges in zip(part.column("body").to_pylist(), part.column("ranges").to_pylist()):
                    merged: list[list[int]] = []
                    for r in sorted(ranges or [], key=lambda r: r["first"]):
                        first, end = r["first"], r["last"] + length
                        if merged and first <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([first, end])
                    edges = [0, *(e for m in merged for e in m), len(body)]
                    kept.append(b"".join(body[i:j] for i, j in zip(edges[::2], edges[1::2])))
                    removed.append(len(body) - len(kept[-1]))
                    spans.append(merged)
                columns = [part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_removed", "spans"])

    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Whole texts without the bytes that a repeated string of ``length`` bytes covers.

    A string counts as repeated when it starts anywhere else, in the same text
    or another one; overlaps count and strings never cross documents. All copies
    go, the first one too. Returns one row per input row: ``doc_id``, ``kept``
    (remaining UTF-8 bytes; a cut may fall inside a character), ``n_removed``,
    ``spans`` (start and end of each removed stretch). Missing texts are empty.
    """
    key = row_key()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit("b")).alias("b"), whole_text().cast("binary").alias("body"))
    ranges = repeated_ranges(texts, length, (64, length - 16, length))
    ranges = ranges.groupBy("a", "b").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    joined = texts.join(ranges, ["a", "b"], "left").select("doc_id", "body", "ranges")
    return joined.mapInArrow(_cut(length), "doc_id long, kept binary, n_removed long, spans array<array<long>>")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of the documents table without passages of 400 repeated bytes."""
    left = remove_repeated_passages(read_documents(spark, tables_dir))
    return left.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept"),  # a cut may leave part of a character
    )
