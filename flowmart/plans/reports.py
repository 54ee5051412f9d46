"""Report jobs over the sessions and the mart of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators import logs, lookups, messages, normalize, reports, sessions
from flowmart.plans import mart
from flowmart.plans.mart import build_mart
from flowmart.plans.sessions import flagged_records, latest_record_dedup, session_finalize
from flowmart.sources import tables


def daily_switch_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_switch_traffic(session_finalize(spark, folder))


def plan_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plan_traffic_summary(build_mart(spark, folder))


def client_type_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_type_traffic(build_mart(spark, folder))


def top_subscribers_by_traffic(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return reports.top_subscribers_by_traffic(session_finalize(spark, folder), k)


def subscriber_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.subscriber_daily_usage(session_finalize(spark, folder))


def unknown_subscriber_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_subscriber_sessions(session_finalize(spark, folder), tables.subscribers(spark, folder))


def approx_distinct_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines per day and switch over staged rows whose start parses."""
    flagged = normalize.parse_staging_times(tables.staging(spark, folder))
    return reports.approx_distinct_subscribers(flagged.where(F.col("start_ts").isNotNull()))


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_session_duration_quantiles(session_finalize(spark, folder))


def redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    flagged = normalize.parse_staging_times(tables.staging(spark, folder))
    rows = (flagged.where(F.col("start_ts").isNotNull())
            .select("idPSX", "sourceFile", "idSubscriber", "idSession",
                    F.col("start_ts").alias("startSession"), F.col("endSession").alias("endText"),
                    "duration", "upTx", "downTx"))
    return reports.redelivery_audit(rows)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.layer_reconciliation(flagged_records(spark, folder))


def mode_difference_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mode_difference_audit(flagged_records(spark, folder), tables.session_states(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    stg = normalize.parse_staging_times(tables.staging(spark, folder))
    msgs = messages.decode(messages.distinct_offsets(tables.messages(spark, folder)))
    lines = logs.record_validation(tables.log_lines(spark, folder))
    return reports.quarantine_report(stg, msgs, lines)


def hourly_switch_load(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_switch_load(session_finalize(spark, folder))


def client_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_daily_traffic(build_mart(spark, folder))


def open_session_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_session_backlog(session_finalize(spark, folder))


def slot_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slot_traffic(latest_record_dedup(spark, folder))


def open_session_age(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_session_age(sessions.session_arrivals(
        flagged_records(spark, folder), tables.session_states(spark, folder)))


def session_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_changes(flagged_records(spark, folder), tables.session_states(spark, folder))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_concurrent_sessions(session_finalize(spark, folder))


def subscriber_traffic_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.subscriber_traffic_spikes(subscriber_daily_usage(spark, folder))


def dimension_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dimension_integrity(
        mart.subscriber_lookup(spark, folder), mart.client_lookup(spark, folder), mart.person_lookup(spark, folder),
        mart.company_lookup(spark, folder), mart.plan_lookup(spark, folder))


def blocked_line_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic that switches carried for lines that should have been cut off."""
    return reports.blocked_line_traffic(session_finalize(spark, folder), lookups.line_status(tables.subscribers(spark, folder)))


def simultaneous_line_use(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in use on several switches at once, a sign of stolen access."""
    return reports.simultaneous_line_use(session_finalize(spark, folder))


def tariff_at_session_start(spark: SparkSession, folder: str) -> DataFrame:
    """The client and tariff that held when each session started, for billing disputes."""
    return lookups.tariffs_at_start(session_finalize(spark, folder), tables.subscribers(spark, folder),
                                    tables.clients(spark, folder), tables.plans(spark, folder))
