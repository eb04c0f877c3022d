"""Shared pieces of the corpus operators: text columns, row keys, stored steps."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.session import run_dir
from gridpulse.sources.tables import table_path

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """A digest of a document's id and text.

    Joins use it to bring decisions back to their rows. Rows that agree in id
    and text are the same document to every operator and share one decision.
    """
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\x1f"), whole_text()))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then read files that every executor sees instead of computing
    the plan again, also after an executor was lost. Spark also knows the true
    size of the table, so it broadcasts it only when it is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def select_rows(docs: DataFrame, keys: DataFrame, copies: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` stands in ``keys.key``.

    Returns the columns of ``docs`` unchanged, whatever their names. With
    ``copies``, that column of ``keys`` says how often each row is returned.
    """
    key, times = free_name(docs, "key"), free_name(docs, "copies")
    keyed = docs.withColumn(key, row_key())
    if copies is None:
        return keyed.join(keys.select(F.col("key").alias(key)), key, "left_semi").select(*columns_of(docs))
    repeated = keyed.join(keys.select(F.col("key").alias(key), F.col(copies).alias(times)), key)
    numbered = repeated.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))))
    return numbered.select(*columns_of(docs))


def columns_of(docs: DataFrame) -> list[Column]:
    """All columns of ``docs``, whatever their names."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
