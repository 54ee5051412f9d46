"""Reports and record operators on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from flowmart import schemas
from flowmart.config import ZERO_UUID
from flowmart.functions.times import time_rebase
from flowmart.operators import normalize, reports

UTC = dt.timezone.utc


def at(hour: int, minute: int = 0) -> dt.datetime:
    """A time on 2024-01-04; from 21:00 on it is the next day in Moscow."""
    return dt.datetime(2024, 1, 4, hour, minute, tzinfo=UTC)


def found(df) -> list[tuple]:
    rows = [tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()]
    return sorted(rows, key=str)


def expect(df, *rows: tuple) -> None:
    assert found(df) == sorted(rows, key=str)


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        (3, 1, 7, at(20, 59), at(22), 60, 10, 1),
        (3, 2, 7, at(21), None, 30, 20, 2),
        (4, 1, 8, at(21, 30), at(21, 40), 600, 5, 0),
        (4, 9, 6, at(22), None, 0, 3, 2),
    ]
    return spark.createDataFrame(rows, (
        "idPSX int, idSession long, idSubscriber int, startSession timestamp, endSession timestamp,"
        "duration long, upTx long, downTx long"))


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        ("c1", "Physical", 1, "Home", 7, at(20, 59), 60, 10, 1),
        ("c1", "Physical", 1, "Home", 8, at(20), 5, 1, 1),
        ("c1", "Physical", 1, "Home", 7, at(21), 1, 2, 3),
        (ZERO_UUID, None, 0, "Base", 99, at(21), 30, 20, 2),
    ]
    return spark.createDataFrame(rows, (
        "idClient string, clientType string, idPlan long, planName string, idSubscriber int,"
        "startSession timestamp, duration long, upTx long, downTx long"))


@pytest.fixture(scope="module")
def deliveries(spark):
    """One session of two records, the first delivered twice; one open session; one record that did not parse."""
    def record(session, file, start, end, duration, up, arrived, valid=True):
        return (session, 3, 7, start, end, duration, up, 0, file, arrived, valid)

    rows = [
        record(1, "A", at(8), None, 60, 10, at(9)),
        record(1, "A", at(8), None, 60, 10, at(10)),
        record(1, "B", at(8), at(8, 30), 5, 1, at(9)),
        record(2, "A", at(8), None, 7, 7, at(9)),
        record(3, "A", None, None, 1, 1, at(9), valid=False),
    ]
    return spark.createDataFrame(rows, T.StructType([*schemas.RECORD.fields, T.StructField("valid", T.BooleanType())]))


def test_sessions_fall_on_the_day_and_hour_they_start_in_moscow(sessions):
    expect(reports.daily_switch_traffic(sessions),
           (20240104, 3, 1, 1, 60, 10, 1), (20240105, 3, 1, 0, 30, 20, 2), (20240105, 4, 2, 1, 600, 8, 2))
    expect(reports.hourly_switch_load(sessions),
           (2024010423, 3, 1, 1, 60, 10, 1), (2024010500, 3, 1, 0, 30, 20, 2),
           (2024010500, 4, 1, 1, 600, 5, 0), (2024010501, 4, 1, 0, 0, 3, 2))
    expect(reports.subscriber_daily_usage(sessions),
           (7, 20240104, 1, 60, 10, 1), (7, 20240105, 1, 30, 20, 2), (8, 20240105, 1, 600, 5, 0), (6, 20240105, 1, 0, 3, 2))


def test_busiest_lines_come_first_and_ties_go_to_the_smaller_line(sessions):
    assert [tuple(r) for r in reports.top_subscribers_by_traffic(sessions, 2).collect()] == [(7, 33, 2), (6, 5, 1)]


def test_backlog_counts_open_sessions_only(sessions):
    expect(reports.open_session_backlog(sessions), (3, 1, at(21), 30, 20, 2), (4, 1, at(22), 0, 3, 2))


def test_only_lines_of_no_export_are_unknown(spark, sessions):
    exported = spark.createDataFrame([(7,), (7,), (8,), (None,)], "idOnPSX long")
    assert [r.idSession for r in reports.unknown_subscriber_sessions(sessions, exported).collect()] == [9]


def test_mart_rollups_keep_unknown_clients_apart(mart):
    expect(reports.plan_traffic_summary(mart), (1, "Home", 3, 2, 13, 5), (0, "Base", 1, 1, 20, 2))
    expect(reports.client_type_traffic(mart), ("Physical", 3, 66, 13, 5), (None, 1, 30, 20, 2))
    expect(reports.client_daily_traffic(mart),
           ("c1", 20240104, 2, 2, 11, 2), ("c1", 20240105, 1, 1, 2, 3), (ZERO_UUID, 20240105, 1, 1, 20, 2))


def test_redeliveries_and_corrections_are_counted_per_file(spark):
    rows = [
        ("A", 1, 10, None), ("A", 1, 10, None),                     # the same again
        ("A", 2, 10, None), ("A", 2, 10, None), ("A", 2, 11, None), # traffic corrected
        ("A", 3, 10, None), ("A", 3, 10, "2024-01-04T09:00:00Z"),   # end added
        ("A", 4, 10, None), ("B", 1, 10, None),                     # delivered once
    ]
    records = spark.createDataFrame(
        [(3, file, 7, session, at(8), 60, up, 0, end) for file, session, up, end in rows],
        "idPSX int, sourceFile string, idSubscriber int, idSession long, startSession timestamp,"
        "duration int, upTx long, downTx long, endText string")
    expect(reports.redelivery_audit(records), ("A", 3, 4, 2))


def test_layers_are_counted_from_staging_to_closed_sessions(deliveries):
    expect(reports.layer_reconciliation(deliveries), (3, 5, 4, 3, 2, 1))


def test_counting_modes_differ_where_a_record_came_twice(spark, deliveries):
    stored = spark.createDataFrame([(3, 1, 7, at(7), None, 100, 100, 0, at(7))], schemas.STATE)
    got = reports.mode_difference_audit(deliveries, stored).collect()
    assert [(r.idSession, r.duration, r.upTx, r.all_duration, r.all_upTx) for r in got] == [(1, 165, 111, 225, 121)]
    assert got[0].endSession == got[0].all_endSession and got[0].endSession.astimezone(UTC) == at(8, 30)


def test_quarantine_report_has_a_row_per_source_even_without_records(spark):
    flags = lambda *valid: spark.createDataFrame([(v,) for v in valid], "valid boolean")
    expect(reports.quarantine_report(flags(True, False, False), flags(True), flags()),
           ("staging", 3, 2), ("message", 1, 0), ("log", 0, 0))


def test_missing_arrival_times_are_stamped_and_rebased_times_shift(spark):
    times = spark.createDataFrame([(1, at(8)), (2, None)], "id int, created_at timestamp")
    expect(normalize.ingest_timestamp(times, at(12)), (1, at(8)), (2, at(12)))
    expect(times.select("id", time_rebase("created_at", 5400)), (1, at(9, 30)), (2, None))
