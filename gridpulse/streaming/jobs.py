"""Structured Streaming jobs over the reading feed and the job log.

Two patterns keep every stored result exact under any batch split, any
arrival order, stops and restarts:

* **Latest-wins merge into month partitions.** ``foreachBatch`` picks the
  latest version of each reading in the batch and merges it into a table of
  current readings partitioned by month: rows of the touched months are
  re-deduplicated together with the batch, so an older version arriving late
  never replaces a newer one. Derived tables (asset-month metrics, daily
  output) are then recomputed for the touched months only. Re-running a batch
  after a failure gives the same tables, which makes the at-least-once
  ``foreachBatch`` effectively exactly-once.
* **Stateful operators with checkpointed state.** Deduplication and running
  aggregates use Spark's state store, whose versions are committed with the
  batch; update-mode output carries the full new value of each changed key,
  so upserting it is idempotent as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from gridpulse.functions.fleet import (
    anomaly_filter,
    canonical_job_type,
    day_end,
    is_failure_job,
    is_high_risk,
    month_of,
    risk_level,
)
from gridpulse.functions.measures import exact_sum
from gridpulse.functions.reference_sql import CURRENT_READINGS_CTE
from gridpulse.operators.cleaning import READING_COLUMNS, current_readings, listed, unlisted
from gridpulse.operators.rollups import metrics_from_current
from gridpulse.schemas import SENSOR_READINGS
from gridpulse.sources.merge import (
    asset_bucket,
    read_partitioned,
    table_exists,
    touched_rows,
    upsert_partitioned,
    write_partitioned,
)
from gridpulse.streaming.feeds import job_stream, reading_stream, run_available

PART = "part_month"
BUCKET = "bucket"
PARTS = [PART, BUCKET]
# Hash buckets per month partition of the stored tables; size it so that one
# bucket of one month is a comfortable rewrite for the cluster.
DEFAULT_BUCKETS = 16
READING_VALUE_COLUMNS = list(READING_COLUMNS)


def _with_part(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(PART, month_of("date")).withColumn(BUCKET, asset_bucket(buckets))


STORED_READINGS = StructType(
    [SENSOR_READINGS[c] for c in READING_VALUE_COLUMNS] + [StructField(PART, StringType()), StructField(BUCKET, IntegerType())]
)

FAULT_DAYS = f"asset_id string, days array<date>, {PART} string, {BUCKET} int"
LAST_REPAIRS = f"asset_id string, repair_date date, {BUCKET} int"


def merge_latest_readings(updates: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS,
                          extra: dict[str, F.Column] | None = None, every_version: bool = False) -> None:
    """Merge reading versions into the (month, bucket)-partitioned table at ``path``, latest wins.

    ``updates`` has the reading columns; ``extra`` adds constant columns
    (such as a quarantine reason) to the stored rows. With ``every_version``
    each version is kept once instead. Only the partitions the batch touches
    are read and rewritten.
    """
    spark = updates.sparkSession
    settle = (lambda rows: rows.dropDuplicates(["reading_id", "reported_at"])) if every_version else current_readings
    batch = settle(updates.select(*READING_VALUE_COLUMNS))
    if table_exists(spark, path):
        old = touched_rows(spark, path, _with_part(batch, buckets), PARTS, STORED_READINGS)
        batch = settle(old.select(*READING_VALUE_COLUMNS).unionByName(batch))
    out = _with_part(batch, buckets)
    for name, value in (extra or {}).items():
        out = out.withColumn(name, value)
    write_partitioned(out, path, PARTS)


def maintain_current_readings(
    spark: SparkSession,
    stream: DataFrame,
    assets: DataFrame,
    out_dir: str,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Keep ``out_dir/current_readings`` (listed assets) and ``out_dir/quarantine`` up to date.

    After each merge every function in ``derived`` receives the current
    readings of the (month, bucket) partitions the batch touched and returns
    rows carrying ``part_month`` and ``bucket`` that replace those partitions
    in ``out_dir/<name>``.
    """
    current_path = f"{out_dir}/current_readings"
    quarantine_path = f"{out_dir}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select(*READING_VALUE_COLUMNS).persist()
        reason = {"reason": F.lit("unknown_asset")}
        merge_latest_readings(listed(versions, assets), current_path, buckets)
        merge_latest_readings(unlisted(versions, assets), quarantine_path, buckets, reason, every_version=True)
        if derived:
            rows = touched_rows(spark, current_path, _with_part(versions, buckets), PARTS, STORED_READINGS)
            for name, build in derived.items():
                write_partitioned(build(rows), f"{out_dir}/{name}", PARTS)
        versions.unpersist()

    run_available(stream.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoints/current_readings")


def stream_ingest_sensor_readings(spark: SparkSession, source_dir: str, assets: DataFrame, out_dir: str,
                                  pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Streaming upsert of current readings; returns the stored table.

    ``buckets`` splits each month; raise it with the fleet, and keep it for the
    life of a table.
    """
    stream = reading_stream(spark, source_dir, pattern, max_files_per_trigger)
    maintain_current_readings(spark, stream, assets, out_dir, buckets=buckets)
    return read_partitioned(spark, f"{out_dir}/current_readings", STORED_READINGS).select(*READING_VALUE_COLUMNS)


METRIC_COLUMNS = (
    "asset_id", "month", "avg_efficiency", "total_output_kwh", "avg_uptime", "peak_output_kw",
    "maintenance_events", "total_maintenance_cost", "maintenance_hours", "asset_type", "region",
    "capacity_kw", "availability_pct", "capacity_factor_pct",
)


def stream_efficiency_metrics(spark: SparkSession, source_dir: str, logs: DataFrame, assets: DataFrame, out_dir: str,
                              pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the asset-month metrics up to date from the reading stream; returns the stored table.

    Each batch recomputes the metrics of the months it touched from the
    stored current readings, the whole job log and the register. Late
    readings and corrections of any age update their own month.
    """

    def metrics(rows: DataFrame) -> DataFrame:
        m = metrics_from_current(rows.select(*READING_VALUE_COLUMNS), logs, assets)
        return m.withColumn(PART, F.col("month")).withColumn(BUCKET, asset_bucket(DEFAULT_BUCKETS))

    stream = reading_stream(spark, source_dir, pattern, max_files_per_trigger)
    maintain_current_readings(spark, stream, assets, out_dir, {"efficiency_metrics": metrics})
    return read_partitioned(spark, f"{out_dir}/efficiency_metrics").select(*METRIC_COLUMNS)


def stream_daily_fleet_output(spark: SparkSession, source_dir: str, assets: DataFrame, out_dir: str,
                              pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily output per asset type, corrected as late readings and new versions arrive.

    Each touched (month, bucket) partition stores exact partial sums per day,
    asset type and bucket (reading count, output in hundredths of a kW,
    efficiency in ten-thousandths and its count); the result adds the
    partials of all buckets, which gives the same numbers as one pass over
    all current readings.
    """
    register = assets.select("asset_id", "asset_type")

    def partials(rows: DataFrame) -> DataFrame:
        return rows.join(register, "asset_id").groupBy("date", "asset_type", PART, BUCKET).agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(F.rint(F.col("output_kw") * 100).cast("long")).alias("output_centi_kw"),
            F.sum(F.rint(F.col("efficiency") * 10000).cast("long")).alias("efficiency_scaled"),
            F.count("efficiency").alias("efficiency_n"),
        )

    stream = reading_stream(spark, source_dir, pattern, max_files_per_trigger)
    maintain_current_readings(spark, stream, assets, out_dir, {"daily_partials": partials})
    totals = spark.read.parquet(f"{out_dir}/daily_partials").groupBy("date", "asset_type").agg(
        F.sum("readings").alias("readings"),
        F.sum("output_centi_kw").alias("output_centi_kw"),
        F.sum("efficiency_scaled").alias("efficiency_scaled"),
        F.sum("efficiency_n").alias("efficiency_n"),
    )
    return totals.select(
        "date",
        "asset_type",
        "readings",
        F.coalesce(F.col("output_centi_kw").cast("double") / 100, F.lit(0.0)).alias("output_kw_total"),
        F.try_divide(F.col("efficiency_scaled").cast("double") / 10000, F.col("efficiency_n").cast("double")).alias(
            "mean_efficiency"
        ),
    )


ALERT_COLUMNS = ["reading_id", "reported_at", "asset_id", "date", "temperature_c", "vibration_mm", "risk_level"]


def stream_sensor_anomaly_alerts(spark: SparkSession, source_dir: str, assets: DataFrame, out_dir: str,
                                 pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per breaching version of a listed asset, appended to a Parquet table.

    The stateful ``dropDuplicates`` on (reading_id, reported_at) drops exact
    repeats across batches; the file sink's commit log makes appends
    exactly-once across restarts. Superseded versions keep their alerts.
    """
    stream = reading_stream(spark, source_dir, pattern, max_files_per_trigger)
    alerts = (
        stream.join(assets.select("asset_id"), "asset_id", "left_semi")
        .where(anomaly_filter())
        .withColumn("risk_level", risk_level())
        .select(*ALERT_COLUMNS)
        .dropDuplicates(["reading_id", "reported_at"])
    )
    path = f"{out_dir}/alerts"
    writer = alerts.writeStream.format("parquet").option("path", path).outputMode("append")
    run_available(writer, f"{out_dir}/_checkpoints/alerts")
    return spark.read.parquet(path).select(*ALERT_COLUMNS)


def stream_reading_quarantine(spark: SparkSession, source_dir: str, assets: DataFrame, out_dir: str,
                              pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Route versions naming unlisted assets or carrying impossible values to a quarantine.

    The reason is the first failing rule: ``unknown_asset``, then
    ``efficiency_range`` (below 0 or above 1), then ``uptime_range`` (below 0
    or above 24); nulls fail no range rule. Other versions pass unchanged to
    ``out_dir/passed``. Each batch writes its own partition, so a re-run batch
    replaces its earlier attempt. The stream keeps no state: a version delivered
    again in a later batch is dropped when the few failing rows are read.
    """
    stream = reading_stream(spark, source_dir, pattern, max_files_per_trigger)
    register = assets.select("asset_id", F.lit(True).alias("listed"))
    eff, up = F.col("efficiency"), F.col("uptime_hours")
    reason = (
        F.when(F.col("listed").isNull(), "unknown_asset")
        .when((eff < 0) | (eff > 1), "efficiency_range")
        .when((up < 0) | (up > 24), "uptime_range")
    )
    routed = (
        stream.join(register, "asset_id", "left")
        .withColumn("reason", reason)
        .drop("listed")
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.dropDuplicates(["reading_id", "reported_at"]).withColumn("batch_id", F.lit(batch_id)).persist()
        write_partitioned(
            tagged.where(F.col("reason").isNotNull()).select("reading_id", "reported_at", "asset_id", "reason", "batch_id"),
            f"{out_dir}/quarantine",
            "batch_id",
        )
        write_partitioned(
            tagged.where(F.col("reason").isNull()).select(*READING_VALUE_COLUMNS, "batch_id"),
            f"{out_dir}/passed",
            "batch_id",
        )
        tagged.unpersist()

    run_available(routed.writeStream.foreachBatch(route), f"{out_dir}/_checkpoints/quarantine")
    columns = "reading_id string, reported_at timestamp, asset_id string, reason string"
    if not table_exists(spark, f"{out_dir}/quarantine"):
        return spark.createDataFrame([], columns)
    stored = spark.read.schema(columns).parquet(f"{out_dir}/quarantine").dropDuplicates(["reading_id", "reported_at"])
    return stored.drop("batch_id")


COST_TOTAL_COLUMNS = ["maintenance_type", "event_count", "total_cost_cad"]


def stream_maintenance_cost_totals(spark: SparkSession, source_dir: str, out_dir: str,
                                   pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Running job count and cost per job type from the job log stream.

    ``dropDuplicates(log_id)`` keeps the seen ids in state so repeats and
    replays count once; the aggregate keeps cents as exact integers. The
    aggregate is small (one row per job type), so each batch writes it whole.
    """
    stream = job_stream(spark, source_dir, pattern, max_files_per_trigger)
    totals = (
        stream.dropDuplicates(["log_id"])
        .withColumn("maintenance_type", canonical_job_type())
        .groupBy("maintenance_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum(F.rint(F.col("cost_cad") * 100).cast("long")).alias("cost_cents"),
        )
    )
    path = f"{out_dir}/maintenance_cost_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "maintenance_type",
            "event_count",
            F.round(F.col("cost_cents").cast("double") / 100, 2).alias("total_cost_cad"),
        )
        out.coalesce(1).write.mode("overwrite").parquet(path)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(write), f"{out_dir}/_checkpoints/totals")
    return spark.read.parquet(path).select(*COST_TOTAL_COLUMNS)


def maintain_last_repairs(spark: SparkSession, stream: DataFrame, out_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Keep the latest failure repair of each asset in ``out_dir/last_repairs``.

    The latest date is the same in whatever order, and however often, the jobs arrive.
    """
    path = f"{out_dir}/last_repairs"

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = lambda rows: rows.groupBy("asset_id", BUCKET).agg(F.max("repair_date").alias("repair_date"))
        repairs = batch.where(is_failure_job() & F.col("asset_id").isNotNull()).withColumn(BUCKET, asset_bucket(buckets))
        repairs = latest(repairs.select("asset_id", BUCKET, F.col("date").alias("repair_date")))
        if table_exists(spark, path):
            repairs = latest(touched_rows(spark, path, repairs, BUCKET, LAST_REPAIRS).unionByName(repairs))
        write_partitioned(repairs, path, BUCKET)

    run_available(stream.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoints/last_repairs")


def stream_unattended_faults(spark: SparkSession, readings_dir: str, jobs_dir: str, assets: DataFrame, out_dir: str,
                             readings_pattern: str = "*.parquet", jobs_pattern: str = "*.parquet",
                             max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Alarm board: assets with high-risk faults that no failure repair has followed yet.

    Each call takes in what has arrived on both feeds and renews the board in
    ``out_dir/unattended_faults``. Behind it stand the fault days of each asset and
    month, renewed wherever readings change, and each asset's latest repair. A
    corrected reading so withdraws its fault, and a repair clears the faults up to
    its date, whichever of them arrives first. The board is made from these small
    tables alone and written whole, so assets with nothing unattended leave it.
    """

    def fault_days(rows: DataFrame) -> DataFrame:
        # An asset-month without faults keeps a row with no days, which replaces earlier ones.
        return rows.groupBy("asset_id", PART, BUCKET).agg(F.collect_set(F.when(is_high_risk(), F.col("date"))).alias("days"))

    readings = reading_stream(spark, readings_dir, readings_pattern, max_files_per_trigger)
    maintain_current_readings(spark, readings, assets, out_dir, {"fault_days": fault_days}, buckets)
    maintain_last_repairs(spark, job_stream(spark, jobs_dir, jobs_pattern, max_files_per_trigger), out_dir, buckets)
    faults = read_partitioned(spark, f"{out_dir}/fault_days", FAULT_DAYS).select("asset_id", F.explode("days").alias("date"))
    repairs = read_partitioned(spark, f"{out_dir}/last_repairs", LAST_REPAIRS).select("asset_id", "repair_date")
    unattended = faults.join(repairs, "asset_id", "left").where("repair_date is null or date > repair_date")
    board = unattended.groupBy("asset_id").agg(
        F.count("*").alias("unattended_faults"), F.min("date").alias("first_fault_date"), F.max("date").alias("last_fault_date")
    )
    board.write.mode("overwrite").parquet(f"{out_dir}/unattended_faults")
    return spark.read.schema(board.schema).parquet(f"{out_dir}/unattended_faults")


LATE_AFTER_HOURS = 48


def stream_hourly_delivery_counts(spark: SparkSession, source_dir: str, out_dir: str,
                                  pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries, distinct readings and late deliveries per UTC hour of arrival.

    Each batch stores its own counts per hour and reading, under its batch id,
    so a re-run batch replaces its earlier attempt and the stream keeps no
    state. The result adds the batches up.
    """
    stream = reading_stream(spark, source_dir, pattern, max_files_per_trigger)
    late = F.col("reported_at") > day_end("date") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    counts_path = f"{out_dir}/hour_readings"

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.date_trunc("hour", "reported_at").alias("window_start"), "reading_id").agg(
            F.count(F.lit(1)).alias("deliveries"), F.count_if(late).alias("late_deliveries")
        )
        write_partitioned(counts.withColumn("batch_id", F.lit(batch_id)), counts_path, "batch_id")

    run_available(stream.writeStream.foreachBatch(count), f"{out_dir}/_checkpoints/hourly")
    schema = "window_start timestamp, reading_id string, deliveries long, late_deliveries long"
    stored = spark.read.schema(schema).parquet(counts_path)
    return (
        stored.groupBy("window_start", "reading_id")
        .agg(F.sum("deliveries").alias("deliveries"), F.sum("late_deliveries").alias("late_deliveries"))
        .groupBy("window_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_readings"),
            F.sum("late_deliveries").alias("late_deliveries"),
        )
    )


def stream_asset_last_seen(spark: SparkSession, source_dir: str, out_dir: str, buckets: int = 16,
                           pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Per reporting asset id: latest delivery time, latest reading day, deliveries.

    The per-asset state is a stateful aggregate; changed assets are upserted
    into a table bucketed by a hash of the asset id.
    """
    stream = reading_stream(spark, source_dir, pattern, max_files_per_trigger)
    seen = stream.groupBy("asset_id").agg(
        F.max("reported_at").alias("last_reported_at"),
        F.max("date").alias("latest_date"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    path = f"{out_dir}/asset_last_seen"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", F.pmod(F.xxhash64("asset_id"), F.lit(buckets)))
        upsert_partitioned(rows, path, ["asset_id"], "bucket")

    run_available(seen.writeStream.outputMode("update").foreachBatch(upsert), f"{out_dir}/_checkpoints/last_seen")
    return spark.read.parquet(path).select("asset_id", "last_reported_at", "latest_date", "deliveries")


def stream_late_reading_watermark(spark: SparkSession, source_dir: str, out_dir: str, allowed_lateness_days: int = 3,
                                  pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily delivery rollup that closes days behind an event-time watermark.

    The event time of a delivery is its reading day. The watermark of a day of
    arrival is the latest reading day among all deliveries that arrived on
    earlier days, minus ``allowed_lateness_days``. A delivery for a day before
    the watermark arrives after its day was closed and is set aside in
    ``late_deliveries``; of the others, the latest version of each reading
    counts. A day is final once the watermark has passed it. Batches of any size
    give the same result when files come in order of arrival. Each batch records
    its rows under its batch id, so a re-run batch replaces its earlier attempt.
    """
    stream = reading_stream(spark, source_dir, pattern, max_files_per_trigger)
    marks_path, on_time_path, late_path = (f"{out_dir}/{name}" for name in ("watermarks", "on_time", "late_deliveries"))
    marks_schema = "arrived date, max_date date, batch_id long"

    def close(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*READING_VALUE_COLUMNS).withColumn("arrived", F.to_date("reported_at")).persist()
        marks = batch.groupBy("arrived").agg(F.max("date").alias("max_date")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitioned(marks, marks_path, "batch_id")
        days = spark.read.schema(marks_schema).parquet(marks_path).where(F.col("batch_id") <= batch_id)
        days = days.groupBy("arrived").agg(F.max("max_date").alias("max_date"))
        earlier = Window.orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
        closed = days.select("arrived", F.date_sub(F.max("max_date").over(earlier), allowed_lateness_days).alias("watermark"))
        is_late = F.coalesce(F.col("date") < F.col("watermark"), F.lit(False))
        tagged = batch.join(closed, "arrived", "left").withColumn("late", is_late).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(tagged.where("late").select(*READING_VALUE_COLUMNS, "batch_id"), late_path, "batch_id")
        on_time = current_readings(tagged.where("not late").select(*READING_VALUE_COLUMNS))
        write_partitioned(on_time.withColumn("batch_id", F.lit(batch_id)), on_time_path, "batch_id")
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(close), f"{out_dir}/_checkpoints/watermark")
    # The closing watermark is a scalar subquery over the recorded marks.
    marks = spark.read.schema(marks_schema).parquet(marks_path)
    watermark = marks.select(F.date_sub(F.max("max_date"), allowed_lateness_days)).scalar()
    schema = StructType([SENSOR_READINGS[c] for c in READING_VALUE_COLUMNS])
    daily = current_readings(spark.read.schema(schema).parquet(on_time_path).drop("batch_id")).groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"), exact_sum("output_kw").alias("output_kw_total")
    )
    return daily.select("date", "readings", "output_kw_total", (F.col("date") < watermark).alias("final"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what each stored result holds once the whole feed
# has been consumed, whatever the batch split.

STREAM_SENSOR_ANOMALY_ALERTS_SQL = """
SELECT DISTINCT reading_id, reported_at, asset_id, date, temperature_c, vibration_mm,
       CASE WHEN vibration_mm > 2.5 AND temperature_c > 70 THEN 'High Risk' ELSE 'Medium Risk' END AS risk_level
FROM sensor_readings
WHERE asset_id IN (SELECT asset_id FROM assets) AND (vibration_mm > 2.5 OR temperature_c > 70)"""

STREAM_READING_QUARANTINE_SQL = """
SELECT reading_id, reported_at, asset_id, reason FROM (
    SELECT DISTINCT reading_id, reported_at, asset_id,
           CASE WHEN asset_id NOT IN (SELECT asset_id FROM assets) THEN 'unknown_asset'
                WHEN efficiency < 0 OR efficiency > 1 THEN 'efficiency_range'
                WHEN uptime_hours < 0 OR uptime_hours > 24 THEN 'uptime_range' END AS reason
    FROM sensor_readings
) WHERE reason IS NOT NULL"""

STREAM_HOURLY_DELIVERY_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, reported_at) AS window_start, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT reading_id) AS BIGINT) AS distinct_readings,
       CAST(count(*) FILTER (WHERE epoch_us(reported_at) > epoch_us(CAST(date + 1 AS TIMESTAMP)) + 48 * 3600000000)
            AS BIGINT) AS late_deliveries
FROM sensor_readings GROUP BY 1"""

STREAM_ASSET_LAST_SEEN_SQL = """
SELECT asset_id, max(reported_at) AS last_reported_at, max(date) AS latest_date, CAST(count(*) AS BIGINT) AS deliveries
FROM sensor_readings GROUP BY asset_id"""

STREAM_UNATTENDED_FAULTS_SQL = f"""
WITH {CURRENT_READINGS_CTE.strip()}
SELECT r.asset_id, count(*) AS unattended_faults, min(r.date) AS first_fault_date, max(r.date) AS last_fault_date
FROM listed_readings r
WHERE r.vibration_mm > 2.5 AND r.temperature_c > 70 AND NOT EXISTS (
    SELECT 1 FROM maintenance_logs m WHERE m.asset_id = r.asset_id AND m.date >= r.date
    AND lower(trim(m.maintenance_type)) IN ('emergency', 'corrective'))
GROUP BY r.asset_id"""
