"""Remove long word sequences that a corpus already holds earlier.

Every window of ``window`` words gets a Rabin-Karp hash. Windows are counted in
Spark, where equal ones meet in one group. To keep the shuffle small they travel
in runs: each window belongs to the smallest hash among the short grams inside
it, which equal windows share, and neighbours mostly share it too. A run then
needs four bytes for each of its windows beside that one hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridpulse.llm.common import read_documents, stored, whole_text

#: Words of the short grams that bring equal windows together.
GRAM_WORDS = 6
#: Characters of text that one step of a task works on.
SLICE_BYTES = 4_000_000
BASE = 0x9E3779B97F4A7C15


def polynomial_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash, modulo 2**64, of each run of ``width`` word hashes."""
    hashes, done, rest = None, 0, width
    power, part, size = BASE, words, 1  # part: hashes of runs of ``size`` words; power: BASE ** size
    while rest:
        if rest & 1:
            hashes = part if hashes is None else hashes[: len(words) - done - size + 1] * np.uint64(power) + part[done : len(words) - size + 1]
            done += size
        rest >>= 1
        if rest:
            part = part[:-size] * np.uint64(power) + part[size:]
            power, size = power * power % 2**64, 2 * size
    return hashes


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def window_runs(texts: list[bytes], window: int, gram: int) -> dict[str, np.ndarray]:
    """The windows of some texts, given in corpus order, as runs.

    Each run has its text's number (``owner``), ``start``, ``starts`` (number of
    windows), and the hash that groups it (``gram``). ``checks`` are the window
    hashes of all runs in a row; ``known`` marks runs of windows that these texts
    already hold earlier, which need no further search.
    """
    split = [t.split() for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    words = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, int(sizes.sum()))
    counts = np.maximum(sizes - window + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    if not len(owner):
        return {}
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = start + np.repeat(np.cumsum(sizes) - sizes, counts)
    whole = _mixed(polynomial_hashes(words, window))[at]
    group = sliding_minimum(_mixed(polynomial_hashes(words, gram)), window - gram + 1)[at]
    known = np.ones(len(at), bool)
    known[np.unique(whole, return_index=True)[1]] = False
    new_run = np.ones(len(at), bool)
    new_run[1:] = (owner[1:] != owner[:-1]) | (known[1:] != known[:-1]) | ((group[1:] != group[:-1]) & ~known[1:])
    first = np.flatnonzero(new_run)
    return {
        "owner": owner[first],
        "start": start[first],
        "starts": np.diff(first, append=len(at)),
        "gram": group[first],
        "known": known[first],
        "checks": whole,
    }


def _runs(window: int, gram: int):
    names = ["doc_id", "at", "starts", "gram", "checks"]

    def rows(part: pa.RecordBatch) -> pa.RecordBatch | None:
        ids, versions, texts = (part.column(c) for c in ("doc_id", "version", "body"))
        numbers = np.lexsort((versions.to_numpy(), ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)))
        keys = list(zip(ids.to_pylist(), versions.to_pylist()))
        numbers = [n for k, n in enumerate(numbers) if not k or keys[n] != keys[numbers[k - 1]]]  # a repeated row is the same document
        runs = window_runs([texts[n].as_py() for n in numbers], window, gram)
        if not runs:
            return None
        owner = pa.array(np.array(numbers)[runs["owner"]])
        # Known runs need no partner: they carry no checks and spread over all groups.
        carried = np.where(runs["known"], 0, runs["starts"])
        at = (versions.take(owner).to_numpy().astype(np.int64) << 32) + runs["start"]
        groups = np.where(runs["known"], _mixed(at.view(np.uint64)), runs["gram"]).view(np.int64)
        checks = runs["checks"][np.repeat(~runs["known"], runs["starts"])].astype(np.uint32).view(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(carried)]), pa.int32()), pa.array(checks))
        columns = [ids.take(owner), pa.array(at), pa.array(runs["starts"], pa.int32()), pa.array(groups), lists]
        return pa.RecordBatch.from_arrays(columns, names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy())
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
                if (found := rows(batch.slice(at, end - at))) is not None:
                    yield found
                at = end

    return find


def repeated_windows(texts: DataFrame, window: int, gram: int = GRAM_WORDS) -> DataFrame:
    """Windows that also start earlier: ``doc_id``, ``version``, ``start``, ``starts`` (how many in a row).

    ``texts`` has ``doc_id``, ``version`` (a number that tells texts under one id
    apart), ``body`` (binary) and ``size`` (its bytes).
    """
    # ``at`` holds the version in its upper half and the first word in its lower half.
    runs = texts.mapInArrow(_runs(window, min(gram, window)), "doc_id long, at long, starts int, gram long, checks array<int>")
    known = F.size("checks") == 0
    met = runs.withColumn("met", F.count("*").over(Window.partitionBy("gram"))).where(known | (F.col("met") > 1))
    single = met.select("doc_id", "at", "starts", "gram", F.posexplode_outer("checks").alias("place", "check"))
    single = single.withColumn("at", F.col("at") + F.coalesce("place", F.lit(0)))
    # Known runs have no check; each stands for itself.
    alone = F.col("check").isNull()
    earlier = F.rank().over(Window.partitionBy("gram", "check").orderBy("doc_id", "at")) > 1
    later = single.withColumn("again", alone | earlier).where("again")
    version, start = F.shiftright("at", 32).cast("int"), F.col("at").bitwiseAND(0xFFFFFFFF).cast("int")
    return later.select("doc_id", version.alias("version"), start.alias("start"), F.when(alone, F.col("starts")).otherwise(1).alias("starts"))


def removal_intervals(starts: np.ndarray, counts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal intervals of words, end excluded, that some windows cover together."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    first, end = starts[order], np.maximum.accumulate((starts + counts + window - 1)[order])
    cuts = np.flatnonzero(first[1:] > end[:-1])
    return list(zip(first[[0, *(cuts + 1)]].tolist(), end[[*cuts, len(end) - 1]].tolist()))


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                kept, sizes, removed, spans = [], [], [], []
                for body, found in zip(part.column("body").to_pylist(), part.column("found").to_pylist()):
                    words = body.split()
                    pairs = np.array([(f["start"], f["starts"]) for f in found or []], np.int64).reshape(-1, 2)
                    gone = removal_intervals(pairs[:, 0], pairs[:, 1], window)
                    edges = [0, *chain.from_iterable(gone), len(words)]
                    kept.append(b" ".join(chain.from_iterable(words[a:b] for a, b in zip(edges[::2], edges[1::2]))))
                    sizes.append(len(words))
                    removed.append(sum(b - a for a, b in gone))
                    spans.append(gone)
                columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "spans", "kept"])

    return cut


def _same_document(texts: DataFrame, found: DataFrame) -> Column:
    return texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["version"] == found["version"])


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Whole texts without the words of a window that the corpus already holds earlier.

    Words are runs of characters other than blanks. A window is ``window``
    consecutive words of one document. It is repeated when the same words also
    start earlier: in a document with a smaller ``doc_id``, or before it in its
    own. So the first copy of a passage stays. Overlaps count.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``spans`` (first and end word of each removed interval, none of which touch)
    and ``kept`` (remaining words joined by one space). A missing text has no
    words. A missing id comes before all others. Repeated rows are one document
    and share its result; different texts under one id are ordered by a hash.
    """
    body = whole_text().cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), body.alias("body"))
    found = repeated_windows(texts.withColumn("size", F.octet_length("body")), window)
    found = stored(found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "starts")).alias("found")), "repeated-words")
    joined = texts.join(found, _same_document(texts, found), "left").select(texts["doc_id"], "body", "found")
    return joined.mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, spans array<array<long>>, kept string")


def repeated_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of the documents table without repeated passages of 20 words."""
    left = remove_repeated_words(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "kept")
