"""Simulated world-model trajectories on one axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.charts import rescale_series
from ..sources.tables import nan_to_null, read_table

SERIES_KEY = ["run_id", "series", "year"]


def series_rescale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (run, series, year) value scaled into its series' fixed plotting
    range; rows equal in (run, series, year) are copies and count once."""
    series = read_table(spark, data_dir, "world_series").dropDuplicates(SERIES_KEY)
    series = series.withColumn("value", nan_to_null("value"))
    return rescale_series(series, read_table(spark, data_dir, "series_limits"), SERIES_KEY)
