"""Run a batch job over an input folder and write its result.

    spark-submit -m flowmart recent_closed_sessions /data/input /data/out/recent
    python -m flowmart session_mart /data/input /data/out/mart --format parquet

The input folder holds the tables as ``<name>.parquet``; the result is written
with Spark's writer in the given format (``noop`` only computes it).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from flowmart.plans import logs, mart, messages, reports, sessions

JOBS = {
    "ods_normalize": sessions.ods_normalize,
    "latest_record_dedup": sessions.latest_record_dedup,
    "session_partials": sessions.session_partials,
    "session_finalize": sessions.session_finalize,
    "closed_sessions": sessions.closed_sessions,
    "state_compaction": sessions.state_compaction,
    "session_mart": mart.session_mart,
    "as_delivered_session_mart": mart.as_delivered_session_mart,
    "recent_closed_sessions": mart.recent_closed_sessions,
    "record_validation": logs.record_validation,
    "slot_alignment": logs.slot_alignment,
    "message_ingest": messages.message_ingest,
    "message_publish": messages.message_publish,
    "daily_switch_traffic": reports.daily_switch_traffic,
    "hourly_switch_load": reports.hourly_switch_load,
    "plan_traffic_summary": reports.plan_traffic_summary,
    "client_type_traffic": reports.client_type_traffic,
    "client_daily_traffic": reports.client_daily_traffic,
    "top_subscribers_by_traffic": reports.top_subscribers_by_traffic,
    "subscriber_daily_usage": reports.subscriber_daily_usage,
    "slot_traffic": reports.slot_traffic,
    "open_session_age": reports.open_session_age,
    "session_change_feed": reports.session_change_feed,
    "peak_concurrent_sessions": reports.peak_concurrent_sessions,
    "subscriber_traffic_spikes": reports.subscriber_traffic_spikes,
    "dimension_integrity": reports.dimension_integrity,
    "simultaneous_line_use": reports.simultaneous_line_use,
    "blocked_line_traffic": reports.blocked_line_traffic,
    "tariff_at_session_start": reports.tariff_at_session_start,
    "unknown_subscriber_sessions": reports.unknown_subscriber_sessions,
    "approx_distinct_subscribers": reports.approx_distinct_subscribers,
    "approx_session_duration_quantiles": reports.approx_session_duration_quantiles,
    "redelivery_audit": reports.redelivery_audit,
    "mode_difference_audit": reports.mode_difference_audit,
    "layer_reconciliation": reports.layer_reconciliation,
    "quarantine_report": reports.quarantine_report,
    "open_session_backlog": reports.open_session_backlog,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="flowmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"flowmart-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.input).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
