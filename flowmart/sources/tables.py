"""Input tables of a warehouse folder, one Parquet table per name.

Columns are selected and cast to the fixed layer schemas, so a scan reads only
the columns a job uses and never infers a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowmart import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` with its fixed ``schema``.

    Giving the reader the schema skips the footer-reading job that schema
    inference would start, and columns bind by name.
    """
    if schema is None:
        return spark.read.parquet(table_path(folder, name))
    return spark.read.schema(schema).parquet(table_path(folder, name))


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """Raw staged records (``flow_staging``)."""
    return read_table(spark, folder, "flow_staging", schemas.STAGING)


def session_states(spark: SparkSession, folder: str) -> DataFrame:
    """Stored partial session states (``session_states``)."""
    return read_table(spark, folder, "session_states", schemas.STATE)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages (``flow_messages``)."""
    return read_table(spark, folder, "flow_messages", schemas.MESSAGE)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Switch log lines (``switch_log_lines``), one row per line of a file."""
    return read_table(spark, folder, "switch_log_lines", schemas.LOG_LINE)


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscriber_lines", schemas.SUBSCRIBER)


def clients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "client_accounts", schemas.CLIENT)


def persons(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_clients", schemas.PHYSICAL)


def companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "company_clients", schemas.COMPANY)


def plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tariff_plans", schemas.PLAN)


def switch_attrs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "switch_attrs", T.StructType(schemas.SWITCH_ATTRS.fields[:-1]))
