"""Reading the training-data tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` of ``folder``; any path that Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
