"""Figures published at a month's close stay; exported tables come back as they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridpulse.plans import catalog, closes
from gridpulse.plans.exports import EXPORTED_TABLES, restore_fleet_exports
from gridpulse.schemas import MAINTENANCE_LOGS
from gridpulse.sources.tables import fields_span_lines, read_csv

from fleet_checks import assert_same_rows, duckdb_over, tables_dir


def test_restatements_match_reference(spark):
    for scale in ("sf0.01", "odd"):
        assert_same_rows(closes.monthly_close_restatements(spark, tables_dir(scale)), duckdb_over(tables_dir(scale)), closes.MONTHLY_CLOSE_RESTATEMENTS_SQL)


def readings(spark, *rows):
    values = [(f"{asset}-{day:%Y%m%d}", asset, day, output, output / 100, at) for asset, day, output, at in rows]
    return spark.createDataFrame(values, "reading_id string, asset_id string, date date, output_kw double, efficiency double, reported_at timestamp").withColumn("asset_type", F.lit("Substation"))


def test_published_months_never_change(spark, scratch_dir):
    jan, feb, at = dt.date(2023, 1, 31), dt.date(2023, 2, 1), dt.datetime(2023, 2, 5, 23, 59)
    first = [("A", jan, 10.0, at), ("A", feb, 30.0, at)]
    path = f"{scratch_dir}/published"

    def publish(rows, as_of):
        versions = closes.closing_versions(readings(spark, *rows)).withColumn("asset_type", F.lit("Substation"))
        published = closes.publish_closed_months(versions, path, as_of)
        return versions, {r.month: r.output_mwh for r in published.collect()}

    assert publish(first, "2023-02-05")[1] == {}
    assert publish(first, "2023-02-06")[1] == {"2023-01": 0.01}
    late = [*first, ("A", jan, 70.0, dt.datetime(2023, 2, 6)), ("B", jan, 5.0, dt.datetime(2023, 3, 1)), ("C", jan, 9.0, dt.datetime(2023, 2, 1))]
    versions, published = publish(late, "2023-04-01")
    assert published == {"2023-01": 0.01, "2023-02": 0.03}
    row = closes.restatements(versions, closes.published_months(spark, path)).where("month = '2023-01'").first()
    assert (row.published_output_mwh, row.current_output_mwh, row.added_readings, row.revised_readings) == (0.01, 0.084, 1, 1)


def test_restored_tables_hold_the_files_rows(spark, scratch_dir):
    tables = {
        "assets": 'region,asset_id,asset_type,capacity_kw\nNorthern Grid,A-1,Substation,10.5\n',
        "sensor_readings": "reported_at,date,asset_id,reading_id,efficiency\n2023-01-02 03:04:05.123456,2023-01-01,A-1,A-1-20230101,0.5\n",
        "maintenance_logs": 'month,notes,log_id,date,resolved\n,"Two lines,\n""quoted""",L1,2023-01-01,True\n2023-09,"",L2,2023-01-01,\n',
        "efficiency_metrics": "month,asset_id,avg_efficiency\n2023-01,A-1,0.123\n",  # made up: no reading says so
    }
    paths = {name: f"{scratch_dir}/{name}.csv" for name in tables}
    for name, text in tables.items():
        with open(paths[name], "w", encoding="utf-8") as file:
            file.write(text)
    spark.range(1).createOrReplaceTempView("efficiency_metrics")
    metrics = restore_fleet_exports(spark, paths, f"{scratch_dir}/out")
    assert metrics.columns == EXPORTED_TABLES["efficiency_metrics"].names
    assert [(r.asset_id, r.month, r.avg_efficiency, r.asset_type) for r in metrics.collect()] == [("A-1", "2023-01", 0.123, None)]
    assert spark.sql("SELECT month, date_format(reported_at, 'HH:mm:ss.SSSSSS') t FROM sensor_readings").first() == ("2023-01", "03:04:05.123456")
    jobs = spark.sql("SELECT log_id, notes, resolved, month FROM maintenance_logs ORDER BY log_id").collect()
    assert jobs == [("L1", 'Two lines,\n"quoted"', True, None), ("L2", "", None, "2023-09")]
    assert spark.table("assets").first().capacity_kw == 10.5


def test_plain_csv_is_read_by_many_tasks(spark, scratch_dir):
    jobs = spark.range(20000).select(F.concat(F.lit("L"), "id").alias("log_id"), F.lit('a "b", c').alias("notes"))
    jobs.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{scratch_dir}/plain")
    assert not fields_span_lines(spark, f"{scratch_dir}/plain")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_csv(spark, f"{scratch_dir}/plain", MAINTENANCE_LOGS)
        assert rows.rdd.getNumPartitions() > 4
        assert rows.where("notes = 'a \"b\", c' and month is null").count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_later_queries_rebuild_nothing(spark, monkeypatch):
    catalog.sql_query(spark, tables_dir("sf0.01"), refresh=True)
    monkeypatch.setattr(catalog, "register_views", lambda *a: 1 / 0)
    assert_same_rows(catalog.sql_query(spark, tables_dir("sf0.01")), duckdb_over(tables_dir("sf0.01")), catalog.SQL_QUERY_SQL)
    assert catalog.sql_query(spark, tables_dir("sf0.01"), "SELECT count(*) AS n FROM v_fleet_monthly", None).first().n > 0
    assert not catalog.is_registered(spark, tables_dir("sf0.001"))
