"""gridpulse: fleet analytics for power assets on Apache Spark.

From an asset register, the daily sensor reading feed and maintenance job logs,
gridpulse builds monthly per-asset metrics and derives fleet KPIs, trends,
rankings, underperformer flags, anomaly reports, maintenance and regional
breakdowns, data-quality audits and streaming views of the feed.

Layout:
    schemas      declared table schemas and value domains
    sources      typed readers and writers (Parquet, CSV, stored tables)
    functions    column expressions shared by the operators
    operators    DataFrame -> DataFrame building blocks
    plans        jobs that read tables, compose operators and store results
    streaming    Structured Streaming jobs over the reading and job feeds
"""

__version__ = "0.1.0"
