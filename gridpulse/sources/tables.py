"""Typed readers and writers for the fleet tables.

Every reader applies the declared schema from :mod:`gridpulse.schemas`; no
schema is ever inferred, so a stray value cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from gridpulse.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Load one whole table from Parquet with its declared schema.

    Only the columns a plan uses are read and filters reach the scan, since
    Catalyst prunes and pushes down through this plain read.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_fleet(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The register, the reading feed and the job log, in that order."""
    return (
        read_table(spark, tables_dir, "assets"),
        read_table(spark, tables_dir, "sensor_readings"),
        read_table(spark, tables_dir, "maintenance_logs"),
    )


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog."""
    return spark.table(name)


def fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether some field of the CSV files under ``path`` holds a line break.

    Such a field begins on a line with an odd number of quotes, as quotes inside
    a field are doubled; without one, every line has an even number. The lines
    are counted by as many tasks as the files have splits.
    """
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType, missing: dict[str, Column] | None = None) -> DataFrame:
    """Read CSV files with a header row against a declared schema.

    Columns are matched by the names in the header, in any order; one that the
    schema lacks is left out, one that the files lack is null, or computed from
    the others as ``missing`` says. All files of a folder must share one header.
    Empty fields become null, quoted empty text stays empty, ``True``/``False``
    parse as booleans, timestamps without a zone are UTC, text is UTF-8 and may
    span lines inside quotes. A row that does not parse fails the read and the
    error names the row.

    Files without line breaks inside fields are read by many tasks each; the
    others by one task for each file.
    """
    reader = spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"')
    reader = reader.option("multiLine", fields_span_lines(spark, path))
    header = reader.csv(path).columns
    declared = {field.name: field.dataType for field in schema}
    # Timestamps are read as text, since the reader takes those without a zone for local time.
    as_read = lambda name: StringType() if isinstance(declared.get(name), TimestampType) else declared.get(name, StringType())
    rows = (
        reader.schema(StructType([StructField(name, as_read(name)) for name in header]))
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("nullValue", "\0")  # any other value than "" keeps quoted empty text apart from empty fields
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    for name, kind in declared.items():
        if name in header and isinstance(kind, TimestampType):
            zoned = F.col(name).rlike(r"(?:[Zz]|[+-]\d\d:?\d\d)$")
            rows = rows.withColumn(name, F.when(zoned, F.col(name)).otherwise(F.concat(name, F.lit("Z"))).cast(kind))
    filled = missing or {}
    absent = lambda name, kind: filled.get(name, F.lit(None)).cast(kind).alias(name)
    return rows.select(*[F.col(name) if name in header else absent(name, kind) for name, kind in declared.items()])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header row, replacing the folder's earlier content.

    Dates are written as ``yyyy-MM-dd``. ``single_file`` gathers the rows
    into one part file and is meant for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def store_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace a stored Parquet table at ``path`` and register it by name.

    A view of the session with that name would hide the table from SQL, so it goes.
    Returns the stored table read back, which also cuts the lineage: later
    steps read the written files instead of recomputing the plan.
    """
    df.write.mode("overwrite").format("parquet").option("compression", "zstd").option("path", path).saveAsTable(name)
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    return spark.read.parquet(path)


def with_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Replace the stored ``month`` with ``yyyy-MM`` of the date."""
    return df.withColumn("month", F.date_format(F.col(date_col), "yyyy-MM"))
