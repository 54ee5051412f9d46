"""Monitoring reports on a few made-up records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from flowmart import schemas
from flowmart.operators import reports, sessions

UTC = dt.timezone.utc


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def record(arrived, end=None, duration=60, up=10, start=at(4, 8), session=1, name="psx_62.0_2024-01-04 11:10:00.csv"):
    return (session, 3, 7, start, end, duration, up, 0, name, arrived)


def test_a_correction_reopens_a_session_in_the_change_feed(spark):
    rows = [
        record(at(4, 9), end=at(4, 9)),                # closed on the first day
        record(at(5, 9), end=at(4, 9)),                # the same again: no change
        record(at(6, 9), up=5),                        # corrected: open after all, and fewer bytes
    ]
    feed = sessions.session_changes(spark.createDataFrame(rows, schemas.RECORD), spark.createDataFrame([], schemas.STATE))
    got = [(r.day, r.change, r.endSession is None, r.upTx) for r in feed.orderBy("day").collect()]
    assert got == [(20240104, "new", False, 10), (20240106, "changed", True, 5)]


def test_sessions_carried_over_midnight_count_towards_the_peak(spark):
    rows = [
        (3, 1, 7, at(4, 20), at(5, 2), 0, 0, 0),       # 23:00 to 05:00 in Moscow
        (3, 2, 8, at(4, 22), at(4, 23), 0, 0, 0),      # next day there, while the first still runs
        (3, 3, 9, at(4, 23), None, 600, 0, 0),         # begins as the second ends
        (3, 4, 9, at(4, 23), at(4, 23), 0, 0, 0),      # never runs
    ]
    columns = "idPSX int, idSession long, idSubscriber int, startSession timestamp, endSession timestamp, duration long, upTx long, downTx long"
    got = reports.peak_concurrent_sessions(spark.createDataFrame(rows, columns)).orderBy("day")
    got = [(r.day, r.peak, r.peak_at.astimezone(UTC)) for r in got.collect()]
    assert got == [(20240104, 1, at(4, 20)), (20240105, 2, at(4, 22))]


def test_days_on_which_no_session_starts_have_no_peak(spark):
    rows = [(3, at(4, 20), at(6, 21), 0), (3, at(5, 22), at(6, 1), 0)]  # the first runs on through the second's day
    got = reports.peak_concurrent_sessions(spark.createDataFrame(rows, "idPSX int, startSession timestamp, endSession timestamp, duration long"))
    assert [(r.day, r.peak) for r in got.orderBy("day").collect()] == [(20240104, 1), (20240106, 2)]


def test_missing_slots_are_counted_between_a_switchs_files(spark):
    names = ["psx_62.0_2024-01-04 11:10:00.csv", "psx_62.0_2024-01-04 11:40:00.csv", "notes.txt"]
    rows = [record(at(4, 9), name=n, session=i) for i, n in enumerate(names)]
    got = reports.slot_traffic(spark.createDataFrame(rows, schemas.RECORD)).collect()
    assert {(r.slot and r.slot.astimezone(UTC), r.missing_slots) for r in got} == {
        (at(4, 8, 10), None), (at(4, 8, 40), 2), (None, None)}


def test_a_spike_is_measured_against_the_lines_own_median_day(spark):
    usage = [(1, d, t, 0) for d, t in enumerate([10, 10, 20, 101])] + [(2, d, 1000, 0) for d in range(4)] \
        + [(3, d, t, 0) for d, t in enumerate([1, 1, 500])]
    got = reports.subscriber_traffic_spikes(spark.createDataFrame(usage, "idSubscriber int, day int, upTx long, downTx long"))
    assert [tuple(r) for r in got.collect()] == [(1, 3, 101, 10)]
