"""Jobs over staged records and stored states: typed records, dedup and sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flowmart.config import BIT_SWITCHES, WAREHOUSE_ZONE
from flowmart.operators import normalize, sessions
from flowmart.sources import tables
from flowmart.workspace import fresh_folder


def typed_records(spark: SparkSession, folder: str, zone: str = WAREHOUSE_ZONE,
                  bit_switches=BIT_SWITCHES) -> DataFrame:
    """Valid staged records, parsed and in bytes, repeats included."""
    return normalize.ods_normalize(tables.staging(spark, folder), zone, bit_switches)


def flagged_records(spark: SparkSession, folder: str, zone: str = WAREHOUSE_ZONE,
                    bit_switches=BIT_SWITCHES) -> DataFrame:
    """Every staged record typed, with a ``valid`` flag, for jobs that deduplicate."""
    return normalize.flagged_records(tables.staging(spark, folder), zone, bit_switches)


def ods_normalize(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed valid records of the staged records; rows whose times do not parse are
    written to ``quarantine_path`` (a fresh folder under the shared folder by default)."""
    stg = tables.staging(spark, folder)
    target = quarantine_path or fresh_folder(spark, "quarantine-staging")
    normalize.staging_rejects(stg).write.mode("append").parquet(target)
    return normalize.ods_normalize(stg)


def latest_record_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.latest_record_dedup(flagged_records(spark, folder))


def session_partials(spark: SparkSession, folder: str, mode: str = "deduplicated") -> DataFrame:
    return sessions.session_partials(flagged_records(spark, folder), mode=mode)


def session_start(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_start(sessions.latest_record_dedup(flagged_records(spark, folder)))


def session_end(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_end(sessions.latest_record_dedup(flagged_records(spark, folder)))


def session_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_totals(sessions.latest_record_dedup(flagged_records(spark, folder)))


def session_finalize(spark: SparkSession, folder: str, mode: str = "deduplicated") -> DataFrame:
    """Every session of the staged records and stored states, merged across days."""
    return sessions.session_finalize(
        flagged_records(spark, folder), tables.session_states(spark, folder), mode=mode)


def closed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose merged end is known; the filter runs after merging, never on records."""
    return session_finalize(spark, folder).where("endSession IS NOT NULL")


def state_compaction(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.state_compaction(tables.session_states(spark, folder))


def unit_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.unit_normalization(tables.staging(spark, folder))


#: The load time that stamps staged records without one, so that a rerun gives the same rows.
LOAD_TIME = dt.datetime(2025, 5, 20, tzinfo=dt.timezone.utc)


def ingest_timestamp(spark: SparkSession, folder: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Staged records with a missing ``created_at`` stamped with ``now``."""
    return normalize.ingest_timestamp(tables.staging(spark, folder), now)
