"""Exact deduplication of whole texts through counting quotient filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import quotient_filter as qf
from gridpulse.llm.common import BLANKS, columns_of, free_name, read_documents, row_key, select_rows, stored, whole_text


def normalized_text():
    """The text without its blank characters; texts are equal when these are."""
    return F.translate(whole_text(), BLANKS, "")


def _count_by_slice(slices: int, flush_rows: int):
    """Filters of one partition's fingerprints, one for each slice of their range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def filters() -> pa.RecordBatch:
            values = np.sort(np.concatenate(held))
            slice_of = (values >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
            numbers, starts = np.unique(slice_of, return_index=True)
            packed = [qf.build(part) for part in np.split(values, starts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64)), pa.array(packed, pa.binary())], ["slice", "filter"])

        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            rows += batch.num_rows
            if rows >= flush_rows:
                yield filters()
                held, rows = [], 0
        if rows:
            yield filters()

    return count


def _repeated_in_slice(table: pa.Table) -> pa.Table:
    """Fingerprints that the merged filter of a slice counts more than once."""
    fingerprints, counts = qf.unpack(qf.merge(table.column("filter").to_pylist()))
    return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})


def repeated_fingerprints(rows: DataFrame, slice_rows: int = 500_000) -> DataFrame:
    """Distinct values of ``rows.fingerprint`` (64-bit) that occur more than once.

    Each partition counts its own fingerprints in quotient filters, split by
    fingerprint range into slices of about ``slice_rows``. A slice's filters
    meet in one task. A fingerprint takes one slot in each filter, however
    often it occurs, so a large group of copies makes no slice large.
    """
    slices = max(8, rows.count() // slice_rows)
    filters = rows.select("fingerprint").mapInArrow(_count_by_slice(slices, 4 * slice_rows), "slice long, filter binary")
    return filters.groupBy("slice").applyInArrow(_repeated_in_slice, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each document, which document of its group of equal texts stays.

    Texts are equal when they are identical after deleting blank characters; a
    missing text counts as empty. Of a group, the text with the most characters
    stays, then the smallest ``doc_id``; a missing id comes last.

    Returns one row per input row: ``key`` (see ``common.row_key``), ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Repeated rows with
    the same id and length are one document, so all of them are marked as kept
    or dropped together. An empty table gives an empty result.

    Fingerprints are counted in quotient filters. Only texts whose fingerprint
    occurs more than once are compared, byte for byte, as grouping keys.
    """
    text = normalized_text()
    slim = stored(
        docs.select("doc_id", row_key().alias("key"), F.length(whole_text()).alias("length"), text.alias("body")).select(
            "doc_id", "key", "length", F.xxhash64("body").alias("fingerprint"), F.sha2("body", 256).alias("text_sha256")
        ),
        "exact-dedup-rows",
    )
    suspects = stored(repeated_fingerprints(slim), "exact-dedup-fingerprints")

    candidates = docs.select("doc_id", F.length(whole_text()).alias("length"), text.alias("body"))
    candidates = candidates.withColumn("fingerprint", F.xxhash64("body")).join(suspects, "fingerprint", "left_semi")
    by_text = candidates.groupBy("body", "length").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    groups = stored(
        by_text.select(F.sha2("body", 256).alias("text_sha256"), "length", "first_id", "n")
        .groupBy("text_sha256")
        .agg(
            F.max_by("first_id", "length").alias("keep_id"),
            F.max("length").alias("keep_length"),
            F.sum("n").alias("group_size"),
        )
        .where("group_size > 1"),
        "exact-dedup-groups",
    )
    joined = slim.join(groups, "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "key",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length")))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Where a document that stays is itself repeated (same id and text), one of
    the repeated rows stays.
    """
    kept = stored(exact_duplicates(docs).where("kept").select("key", "doc_id", "text_sha256", "group_size"), "exact-dedup-kept")
    again = kept.where("group_size > 1").groupBy("doc_id", "text_sha256").count().where("count > 1")
    rows = select_rows(docs, kept)
    if again.isEmpty():
        return rows
    digest = free_name(docs, "digest")
    rows = rows.withColumn(digest, F.sha2(normalized_text(), 256))
    surplus = again.select(F.col("text_sha256").alias(digest))
    single = rows.join(surplus, digest, "left_anti").select(*columns_of(docs))
    repeated = rows.join(surplus, digest, "left_semi").dropDuplicates([digest]).select(*columns_of(docs))
    return single.union(repeated)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate groups of the documents table."""
    return exact_duplicates(read_documents(spark, tables_dir)).drop("key")
