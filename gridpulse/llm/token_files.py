"""Token files: concatenated ids with Elias-Fano coded document boundaries.

A file holds a run of documents in ascending id order::

    magic "TOKF", bytes per id (2 or 4), number of missing document ids
    document ids, Elias-Fano coded (ids without a value come first, uncoded)
    document ends as positions in the id array, Elias-Fano coded
    the ids of all documents in a row, little-endian
    a line feed

Files are numbered in the order of their documents, ``part-00000...`` first.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm import elias_fano
from gridpulse.llm.bpe import share_tokenizer
from gridpulse.llm.common import read_documents, stored, tokenizer_file, whole_text
from gridpulse.llm.word_pieces import shared_encoder
from gridpulse.session import run_dir

HEADER = "<4sBIQ"
SIGN = np.uint64(1 << 63)


def pack_file(part: int, doc_ids: list[int | None], ends: np.ndarray, ids: bytes, width: int) -> bytes:
    """One token file without its final line feed."""
    known = np.array([d for d in doc_ids if d is not None], dtype=np.int64).view(np.uint64) ^ SIGN  # keeps the order of negative ids
    header = struct.pack(HEADER, b"TOKF", width, part, len(doc_ids) - len(known))
    return header + elias_fano.encode(known) + elias_fano.encode(ends.astype(np.uint64)) + ids


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, data: bytes):
        magic, width, self.part, self.missing = struct.unpack_from(HEADER, data)
        if magic != b"TOKF":
            raise ValueError("not a token file")
        self.known = elias_fano.Sequence(data, struct.calcsize(HEADER))
        self.ends = elias_fano.Sequence(data, self.known.end)
        count = self.ends[self.ends.n - 1] if self.ends.n else 0
        self.ids = np.frombuffer(data, f"<u{width}", count, self.ends.end)

    def __len__(self) -> int:
        return self.ends.n

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        """The ids of some documents, end excluded; those without one come first."""
        missing = max(0, min(last, self.missing) - first)
        known = self.known.select(first + missing - self.missing, last - self.missing) if last > self.missing else np.zeros(0, np.uint64)
        return [None] * missing + (known ^ SIGN).view(np.int64).tolist()

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where some documents begin in the id array, and where the last of them ends."""
        ends = self.ends.select(max(0, first - 1), last).astype(np.int64)
        return ends if first else np.concatenate([[0], ends])

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        start, end = self.bounds(i, i + 1)
        return self.ids[start:end]


def _write_part(tokenizer, end_id: int, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        end = np.array([end_id], dtype=f"<u{width}").tobytes()
        doc_ids, lengths, chunks = [], [], []
        for batch in batches:
            doc_ids += batch.column("doc_id").to_pylist()
            for at in range(0, batch.num_rows, 500):
                for text in batch.column("text").slice(at, 500).to_pylist():
                    ids = np.frombuffer(encoder.encode(text), dtype="<u4").astype(f"<u{width}").tobytes()
                    lengths.append(len(ids) // width + 1)
                    chunks += [ids, end]
        if doc_ids:
            data = pack_file(TaskContext.get().partitionId(), doc_ids, np.cumsum(lengths), b"".join(chunks), width)
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["file"])

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, file_chars: int = 16_000_000) -> None:
    """Encode whole texts and write them as token files in ascending ``doc_id`` order.

    ``end_id`` closes each document; a missing text is empty. Missing document
    ids come first; rows with equal ids are ordered by text. The number of files
    follows from the length of all texts, so a file of about ``file_chars``
    characters, which one task builds in memory, stays the same size however
    large the table is. Spark's own writer commits the files, so a task that
    runs twice leaves one file. An empty table gives no token files.
    """
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_path)
    size = shared_encoder(tokenizer.value).library.get_vocab_size()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    chars = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    files = int(chars // file_chars) + 1
    ordered = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    packed = ordered.select("doc_id", "text").mapInArrow(_write_part(tokenizer, end_id, 2 if size <= 1 << 16 else 4), "file binary")
    packed.select(F.col("file").cast("string")).write.option("lineSep", "\n").text(path)


def _read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            file = TokenFile(data.as_buffer())
            for at in range(0, len(file), 2000):
                last = min(at + 2000, len(file))
                bounds = file.bounds(at, last)
                ids = [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [pa.array([file.part] * len(ids), pa.int64()), pa.array(file.doc_ids(at, last), pa.int64()), pa.array(bounds[:-1]), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start_in_file", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of all token files of a folder, one row each.

    Columns: ``part`` (file number), ``doc_id``, ``start_in_file`` (ids before
    it in the file), ``ids`` (little-endian unsigned 32-bit integers).
    """
    files = spark.read.format("binaryFile").load(path).where("length > 1")
    return files.select("content").mapInArrow(_read_part, "part long, doc_id long, start_in_file long, ids binary")


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document starts in the whole collection, with a checksum of its ids.

    The starts of files add up the ids of the files before them; this running
    sum has one row for each file.
    """
    rows = read_token_files(spark, path).select(
        "part", "doc_id", "start_in_file", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    rows = stored(rows, "token-offsets")
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return rows.join(files, "part").select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, tables_dir: str, path: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents table as token files and return what they hold."""
    path = path or run_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), path, tokenizer_path or tokenizer_file("byte_bpe_50k.json"))
    return token_offsets(spark, path)
