"""Keyed upserts into month-partitioned Parquet tables.

Plain Parquet has no MERGE statement, so a keyed upsert rewrites only the
partitions that receive changed rows, using dynamic partition overwrite.
Tables are partitioned by month and by a hash bucket of the asset id, so a
change rewrites one bucket of one month, not the whole month:
existing rows of those partitions whose key is not updated are carried over,
updated keys take their new rows, and untouched partitions are left as they
are. The write goes through Spark's staging folder and replaces the affected
partitions at commit, so a failed attempt leaves the table unchanged and a
retried attempt produces the same table (the upsert is idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _cols(partition_cols: str | Sequence[str]) -> list[str]:
    return [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)


def write_partitioned(df: DataFrame, path: str, partition_cols: str | Sequence[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for.

    Rows are gathered by partition first, so each gets few files; Spark splits
    partitions too large for one task.
    """
    parts = _cols(partition_cols)
    (
        df.hint("rebalance", *map(F.col, parts))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def touched_rows(spark: SparkSession, path: str, touched: DataFrame, partition_cols: str | Sequence[str],
                 schema: StructType | str) -> DataFrame:
    """Stored rows of the partitions that ``touched`` has rows for.

    The distinct partition values, at most as many as the table has partitions,
    become a filter, so the scan lists and reads only these. The declared
    schema also reads a table that holds no rows yet.
    """
    parts = _cols(partition_cols)
    listed = touched.select(*parts).distinct()
    values = listed.collect()
    stored = spark.read.schema(schema).parquet(path)
    for name in parts:
        stored = stored.where(F.col(name).isin(list({row[name] for row in values})))
    return stored.join(F.broadcast(spark.createDataFrame(values, listed.schema)), parts, "left_semi")


def upsert_partitioned(updates: DataFrame, path: str, keys: Sequence[str], partition_cols: str | Sequence[str],
                       columns: Sequence[str] | None = None) -> None:
    """Upsert ``updates`` into the table at ``path`` by ``keys``.

    ``updates`` holds the complete new rows of every changed key (one row per
    key), including the partition columns. Keys must not move between
    partitions.
    """
    parts = _cols(partition_cols)
    cols = list(columns or updates.columns)
    updates = updates.select(*cols).persist()
    try:
        _upsert(updates, path, keys, parts)
    finally:
        updates.unpersist()


def _upsert(updates: DataFrame, path: str, keys: Sequence[str], parts: list[str]) -> None:
    spark, cols = updates.sparkSession, updates.columns
    if not table_exists(spark, path):
        write_partitioned(updates, path, parts)
        return
    carried = (
        touched_rows(spark, path, updates, parts, updates.schema)
        .join(updates.select(*keys), list(keys), "left_anti")
        .select(*cols)
    )
    write_partitioned(carried.unionByName(updates), path, parts)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a partitioned table. With its declared schema, it can also be read while it has no rows or is not written yet."""
    if schema and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def asset_bucket(buckets: int, asset_col: str = "asset_id"):
    """Stable hash bucket of an asset id, used to split month partitions."""
    return F.pmod(F.xxhash64(F.col(asset_col)), F.lit(buckets)).cast("int")
