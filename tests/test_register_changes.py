"""Register changes reach the stored tables, once, and leave other assets alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridpulse.plans import catalog, register, storage
from gridpulse.sources.tables import read_fleet

from fleet_checks import assert_same_rows, duckdb_over, rows_of, tables_dir

CHANGED_SQL = register.metrics_with_register_sql("""
    SELECT * REPLACE (CASE asset_id WHEN 'WTG-001' THEN 1234.5 ELSE capacity_kw END AS capacity_kw) FROM assets
    UNION ALL
    SELECT DISTINCT asset_id, 'Wind Turbine', 'Northern Grid', 2500, CAST(NULL AS INT), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE)
    FROM sensor_readings WHERE asset_id NOT IN (SELECT asset_id FROM assets)""")


def test_changes_release_rows_and_renew_metrics(spark, scratch_dir):
    directory = tables_dir("sf0.01")
    storage.store_fleet_tables_job(spark, directory, scratch_dir)
    assets, readings, _ = read_fleet(spark, directory)
    new = readings.join(assets, "asset_id", "left_anti").select("asset_id").distinct()
    new = new.withColumns({"asset_type": F.lit("Wind Turbine"), "region": F.lit("Northern Grid"), "capacity_kw": F.lit(2500.0)})
    changed = assets.where("asset_id = 'WTG-001'").withColumn("capacity_kw", F.lit(1234.5))
    changes = changed.unionByName(new, allowMissingColumns=True)
    assert new.count() > 0
    # A made-up mark on an asset that the changes don't name shows whether its metrics are left alone.
    other = spark.table("efficiency_metrics").where("asset_id <> 'WTG-001'").agg(F.min("asset_id")).first()[0]
    marked = F.when(F.col("asset_id") == other, -1.0).otherwise(F.col("peak_output_kw"))
    register.replace_version(spark.table("efficiency_metrics").withColumn("peak_output_kw", marked), "efficiency_metrics")

    names = ("assets", "sensor_readings", "maintenance_logs", "sensor_readings_quarantine", "maintenance_logs_quarantine", "efficiency_metrics")
    seen = []
    for _ in range(2):
        register.apply_register_changes(spark, changes)
        seen.append([rows_of(spark.table(name).collect()) for name in names])
    assert seen[0] == seen[1]
    assert spark.table("sensor_readings_quarantine").count() == 0
    assert spark.table("sensor_readings").count() == readings.select("reading_id").distinct().count()

    metrics = spark.table("efficiency_metrics")
    untouched = metrics.where(F.col("asset_id") == other)
    assert untouched.count() > 0 and untouched.where("peak_output_kw <> -1").isEmpty()
    assert_same_rows(metrics.where(F.col("asset_id") != other), duckdb_over(directory), f"SELECT * FROM ({CHANGED_SQL}) WHERE asset_id <> '{other}'")


def test_a_run_that_stopped_halfway_is_completed(spark, scratch_dir):
    directory = tables_dir("sf0.001")
    storage.store_fleet_tables_job(spark, directory, scratch_dir)
    held = spark.table("sensor_readings_quarantine")
    changes = held.select("asset_id").distinct().withColumns({"asset_type": F.lit("Substation"), "region": F.lit("Eastern Grid"), "capacity_kw": F.lit(1.0)})
    assets = spark.table("assets")
    changes = assets.limit(0).unionByName(changes, allowMissingColumns=True)
    rows = changes.collect()
    changes = spark.createDataFrame(rows, assets.schema)
    total = spark.table("sensor_readings").count() + held.count()
    # The clean table has the released rows already, the quarantine still holds them.
    held.select(*spark.table("sensor_readings").columns).write.mode("append").format("parquet").saveAsTable("sensor_readings")
    register.apply_register_changes(spark, changes)
    assert spark.table("sensor_readings").count() == total


def test_views_named_like_the_stored_tables_are_no_obstacle(spark, scratch_dir):
    directory = tables_dir("sf0.001")
    catalog.register_views(spark, directory)
    storage.store_fleet_tables_job(spark, directory, scratch_dir)
    assert not {t.name for t in spark.catalog.listTables() if t.isTemporary} & {"assets", "efficiency_metrics"}
    change = spark.table("assets").where("asset_id = 'WTG-001'").withColumn("capacity_kw", F.lit(1234.5))
    catalog.register_views(spark, directory)
    metrics = register.apply_register_changes(spark, change)
    assert {r[0] for r in metrics.where("asset_id = 'WTG-001'").select("capacity_kw").collect()} == {1234.5}
    for name in catalog.VIEW_NAMES:
        spark.catalog.dropTempView(name)
