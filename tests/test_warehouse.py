"""Warehouse properties: batching, compaction, expiry, bucketing and clustered writes."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from flowmart import schemas
from flowmart.config import RECORD_KEY
from flowmart.functions.times import day_key
from flowmart.operators import normalize, sessions
from flowmart.plans import bootstrap, dimensions, loading
from flowmart.plans.commit_log import CommitLog
from flowmart.plans.warehouse import Warehouse
from flowmart.sources import tables
from tests.frames import diff, plan_text, spark_rows


@pytest.fixture(scope="module")
def staged(spark, sf001):
    return tables.staging(spark, sf001)


def batches_by_day(stg):
    days = sorted(r[0] for r in stg.select(day_key("created_at").alias("d")).distinct().collect())
    return [stg.where(day_key("created_at") == d) for d in days]


def test_states_of_any_batching_merge_to_the_same_sessions(spark, staged):
    wh = loading.new_warehouse(spark, "test-batches")
    for batch_id, batch in enumerate(batches_by_day(staged)):
        loading.load_batch(wh, batch, batch_id)
    got = spark_rows(loading.warehouse_sessions(wh))
    want = spark_rows(sessions.session_finalize(normalize.ods_normalize(staged)))
    assert diff(got, want) == ([], [])


def test_rerunning_a_batch_does_not_double_it(spark, staged):
    wh = loading.new_warehouse(spark, "test-rerun")
    loading.load_batch(wh, staged, 0)
    once = spark_rows(loading.warehouse_sessions(wh))
    loading.load_batch(wh, staged, 0)
    assert spark_rows(loading.warehouse_sessions(wh)) == once


def test_corrected_redelivery_in_a_later_batch_replaces_sums(spark):
    msk = dt.timezone(dt.timedelta(hours=3))
    # Made-up deliveries of one record: the original, a correction an hour later, a stale copy.
    first = [(1, 3, 7, "2024-01-04T08:00:00+03:00", None, 10, 100, 100, "A", dt.datetime(2024, 1, 4, 8, 10, tzinfo=msk))]
    fixed = [(1, 3, 7, "2024-01-04T08:00:00+03:00", None, 10, 150, 100, "A", dt.datetime(2024, 1, 4, 9, 10, tzinfo=msk))]
    stale = [(1, 3, 7, "2024-01-04T08:00:00+03:00", None, 10, 100, 100, "A", dt.datetime(2024, 1, 4, 8, 10, tzinfo=msk))]
    wh = loading.new_warehouse(spark, "test-correction")
    for i, rows in enumerate((first, fixed, stale)):
        loading.load_batch(wh, spark.createDataFrame(rows, schemas.STAGING), i)
    r = loading.warehouse_sessions(wh).first()
    assert (r.duration, r.upTx, r.downTx) == (10, 150, 100)


def test_compaction_changes_no_session(spark, sf001):
    wh = loading.new_warehouse(spark, "test-compaction")
    loading.seed_states(wh, tables.session_states(spark, sf001), batch_id=0)
    before = spark_rows(loading.warehouse_sessions(wh))
    rows_before = loading.read_states(wh).count()
    loading.compact_states(wh)
    assert loading.read_states(wh).count() < rows_before
    assert spark_rows(loading.warehouse_sessions(wh)) == before


def test_expiry_keeps_states_and_the_mart(spark, staged, sf001):
    wh = loading.new_warehouse(spark, "test-expiry")
    loading.seed_states(wh, tables.session_states(spark, sf001), batch_id=-1)
    loading.append_staging(wh, staged, 0)
    loading.load_batch(wh, staged, 0)
    before = spark_rows(loading.warehouse_sessions(wh))
    as_of = loading.DEFAULT_AS_OF
    loading.expire(wh, as_of)
    kept = loading.read_staging(wh)
    cutoff = F.lit(as_of - loading.DEFAULT_TTL).cast("timestamp")
    assert kept.where(F.col("created_at") <= cutoff).count() == 0
    assert kept.count() == staged.where(F.col("created_at") > cutoff).count()
    assert loading.read_records(wh).where(F.col("created_at") <= cutoff).count() == 0
    assert spark_rows(loading.warehouse_sessions(wh)) == before


def test_clustered_files_hold_one_partition_sorted_by_record_key(spark, staged):
    wh = loading.new_warehouse(spark, "test-clustered")
    loading.append_records(wh, normalize.ods_normalize(staged), 0)
    df = loading.read_records(wh).withColumn("file", F.input_file_name())
    per_file = df.groupBy("file").agg(F.count_distinct("start_day", "idPSX").alias("n"))
    assert per_file.where("n > 1").count() == 0
    keys = [F.col(c) for c in RECORD_KEY]
    for row in df.select("file").distinct().limit(3).collect():
        rows = df.where(F.col("file") == row.file).select(*keys).collect()
        assert rows == sorted(rows, key=lambda r: tuple(r))


def test_bucketed_states_merge_without_a_shuffle(spark, sf001):
    location = loading.fresh_folder(spark, "test-bucketing")
    states = tables.session_states(spark, sf001)
    table = loading.bucketed_states(spark, states, location, buckets=4)
    assert spark_rows(table) == spark_rows(states, table.columns)
    merged = table.groupBy("idPSX", "idSession", "idSubscriber").agg(F.sum("upTx"))
    assert "Exchange" not in plan_text(spark, merged)


def test_exact_redelivery_changes_nothing_when_deduplicated(spark, staged):
    once = spark_rows(sessions.session_finalize(normalize.ods_normalize(staged)))
    twice = spark_rows(sessions.session_finalize(normalize.ods_normalize(staged.unionByName(staged))))
    assert once == twice


def test_fail_mode_stops_on_a_bad_record(spark, staged):
    wh = loading.new_warehouse(spark, "test-fail")
    with pytest.raises(ValueError, match="does not parse"):
        loading.load_batch(wh, staged, 0, on_error="fail")
    assert wh.read("ods", "tc_netflow") is None


def test_a_new_reader_sees_the_latest_version(spark, sf001):
    from flowmart.plans.warehouse import STATE_TABLE, Warehouse
    wh = loading.new_warehouse(spark, "test-pointer")
    loading.seed_states(wh, tables.session_states(spark, sf001), batch_id=0)
    first = wh.current_version(*STATE_TABLE)
    loading.compact_states(wh)
    latest = wh.current_version(*STATE_TABLE)
    assert latest != first
    assert Warehouse(spark, wh.root).current_version(*STATE_TABLE) == latest


def test_version_log_failures_are_raised_and_other_readers_follow(spark, tmp_path, monkeypatch):
    wh, reader = Warehouse(spark, f"{tmp_path}/wh"), Warehouse(spark, f"{tmp_path}/wh")
    assert reader.read("dict", "any") is None
    for n in (3, 5):
        wh.replace("dict", "any", spark.range(n))
        assert reader.read("dict", "any").count() == n

    def broken(self):
        raise TimeoutError("storage does not answer")

    monkeypatch.setattr(CommitLog, "entries", broken)
    with pytest.raises(TimeoutError):
        wh.append_batch("dict", "any", spark.range(1), 7)
    monkeypatch.undo()
    assert reader.read("dict", "any").count() == 5


def test_compaction_keeps_the_stored_ingestion_day(spark, sf0001, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    loading.load_batch(wh, tables.staging(spark, sf0001), batch_id=0)
    days = lambda: {r[0] for r in loading.read_states(wh).select("ingest_day").distinct().collect()}
    before = days()
    loading.compact_states(wh)
    assert days() == before and len(before) > 1
    records = loading.read_records(wh)
    assert records.count() == records.select(*RECORD_KEY).distinct().count()


def test_a_correction_withdraws_an_end(spark):
    hour = lambda h: dt.datetime(2024, 1, 4, h, tzinfo=dt.timezone.utc)
    # Made-up deliveries: both sessions close, then a correction reopens the record that closed them last.
    # The second session has an earlier closing record left.
    start, early, late = "2024-01-04T05:00:00Z", "2024-01-04T06:00:00Z", "2024-01-04T07:00:00Z"
    batches = [
        [(2, 3, 7, start, early, 10, 1, 1, "A", hour(7))],
        [(1, 3, 7, start, late, 10, 1, 1, "B", hour(8)), (2, 3, 7, start, late, 10, 1, 1, "B", hour(8))],
        [(1, 3, 7, start, None, 10, 1, 1, "B", hour(9)), (2, 3, 7, start, None, 10, 1, 1, "B", hour(9))],
    ]
    wh = loading.new_warehouse(spark, "test-withdrawn")
    frames = [spark.createDataFrame(rows, schemas.STAGING) for rows in batches]
    for i, batch in enumerate(frames):
        loading.load_batch(wh, batch, i)
    got = {r.idSession: r.endSession and r.endSession.astimezone(dt.timezone.utc) for r in loading.warehouse_sessions(wh).collect()}
    assert got == {1: None, 2: hour(6)}
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = sessions.session_finalize(normalize.ods_normalize(everything))
    assert spark_rows(loading.warehouse_sessions(wh)) == spark_rows(want)


def test_maintenance_keeps_sessions_and_settles(spark, staged, sf001):
    wh = loading.new_warehouse(spark, "test-maintenance")
    loading.append_staging(wh, staged, 0)
    loading.append_records(wh, normalize.ods_normalize(staged), 0)
    loading.seed_states(wh, tables.session_states(spark, sf001), batch_id=0)
    before = spark_rows(loading.warehouse_sessions(wh))
    first = loading.maintain(wh, loading.DEFAULT_AS_OF).collect()
    assert spark_rows(loading.warehouse_sessions(wh)) == before
    assert {r.layer for r in first if r.rows_after < r.rows_before} == {"staging", "records", "states"}
    records = loading.read_records(wh)
    assert records.count() == records.select(*RECORD_KEY).distinct().count()
    again = loading.maintain(wh, loading.DEFAULT_AS_OF).collect()
    assert all(r.rows_after == r.rows_before for r in again)
    assert sum(r.rows_after for r in first) == sum(r.rows_after for r in again)


def test_a_reset_warehouse_holds_only_what_is_loaded_after(spark, staged):
    wh = loading.new_warehouse(spark, "test-reset")
    few = staged.limit(50).cache()
    bootstrap.bootstrap(wh, staged)
    bootstrap.bootstrap(wh, few, reset=True)
    assert loading.read_staging(wh).count() == 50
    assert spark_rows(loading.warehouse_sessions(wh)) == spark_rows(sessions.session_finalize(normalize.ods_normalize(few)))


def _corrected_deliveries():
    """Made-up deliveries: 40 records of 12 sessions, each delivered up to three times with other ends and sums."""
    chance, rows = random.Random(5), []
    hour = lambda h: dt.datetime(2024, 1, 4, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    for record in range(40):
        for delivery in range(chance.randint(1, 3)):
            end = hour(chance.randint(2, 9)).isoformat() if chance.random() < 0.5 else None
            rows.append((record % 12, 3, 7, hour(1).isoformat(), end, chance.randint(1, 99), chance.randint(1, 99), 1,
                         f"file {record}", hour(10 + 5 * delivery + chance.randint(0, 4))))
    return rows


def test_any_writers_and_orders_give_the_same_sessions(spark):
    """Writers at the same time, attempts that overlap and late retries; the published mart shows each batch by itself."""
    rows = _corrected_deliveries()
    wh = loading.new_warehouse(spark, "test-writers")
    random.Random(6).shuffle(rows)
    frames = [spark.createDataFrame(rows[i::5], schemas.STAGING) for i in range(5)]
    load = lambda i: loading.load_batch(wh, frames[i], i // 2, writer=f"writer {i % 2}")
    load(0)
    dimensions.load_dimension(wh, "plan", spark.createDataFrame([], schemas.PLAN))
    for name, schema in (("subscriber", schemas.SUBSCRIBER), ("client", schemas.CLIENT), ("physical", schemas.PHYSICAL), ("company", schemas.COMPANY)):
        dimensions.load_dimension(wh, name, spark.createDataFrame([], schema))
    dimensions.build_lookups(wh)
    dimensions.publish_mart(wh)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(load, [1, 2, 3, 4, 2, 1]))
    load(0)
    want = sessions.session_finalize(normalize.ods_normalize(spark.createDataFrame(rows, schemas.STAGING)))
    assert spark_rows(loading.warehouse_sessions(wh)) == spark_rows(want)
    assert spark_rows(spark.table("dm.session_mart"), want.columns) == spark_rows(want)


def test_expired_records_sent_again_change_nothing(spark):
    rows = _corrected_deliveries()
    week = dt.timedelta(days=7)
    wh = loading.new_warehouse(spark, "test-resend")
    loading.append_staging(wh, spark.createDataFrame(rows, schemas.STAGING), 0)
    loading.load_batch(wh, spark.createDataFrame(rows, schemas.STAGING), 0)
    before = spark_rows(loading.warehouse_sessions(wh))
    loading.expire(wh, rows[0][-1] + week)
    assert spark.table("ods.tc_netflow").count() == 0 and loading.read_records(wh).count() == 0
    again = [(*row[:6], row[6] + 1, *row[7:-1], row[-1] + week) for row in rows]
    loading.load_batch(wh, spark.createDataFrame(again, schemas.STAGING), 1)
    assert spark_rows(loading.warehouse_sessions(wh)) == before
    assert spark.table("ods.tc_netflow").count() == 40
    loading.compact_states(wh)
    assert spark_rows(loading.warehouse_sessions(wh)) == before


def test_a_line_statement_reads_a_small_share_of_a_day(spark):
    """Made-up day of one file with 60,000 lines, of which one is asked for; pages without it are skipped."""
    day = dt.datetime(2024, 1, 4, 12, tzinfo=dt.timezone.utc)
    wh = loading.new_warehouse(spark, "test-statement")
    rows = spark.range(60_000).select(
        F.col("id").alias("idSession"), F.lit(3).alias("idPSX"), F.col("id").cast("int").alias("idSubscriber"), F.lit(day).alias("startSession"),
        F.lit(None).cast("timestamp").alias("endSession"), F.lit(1).alias("duration"), F.lit(1).cast("long").alias("upTx"),
        F.lit(1).cast("long").alias("downTx"), F.lit("a").alias("sourceFile"), F.lit(day).alias("created_at"))
    loading.append_records(wh, rows, 1)
    assert [r.idSession for r in loading.line_statement(wh, [31_000], 20240104, 20240104).collect()] == [31_000]
    assert loading.line_statement(wh, [31_000], 20240105, 20240106).count() == 0
    scan = loading.read_records(wh).where("start_day = 20240104 AND idSubscriber = 31000")
    execution = scan._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    while nodes[-1].children().size():
        nodes.append(nodes[-1].children().apply(0))
    assert 0 < nodes[-1].metrics().apply("numOutputRows").value() <= 20_000


def test_stored_states_are_read_and_moved_once_for_the_sessions(spark):
    t = lambda minute: dt.datetime(2024, 1, 4, 8, minute, tzinfo=dt.timezone.utc)
    # Made-up rows: a record sent twice, another record of the session, and two states that sum up older records.
    records = [(0, 1, 7, t(1), None, 10, 100, 10, t(10), "A", False), (0, 1, 7, t(1), None, 10, 150, 10, t(20), "A", False),
               (0, 1, 7, t(2), (t(12), "B", t(2), t(9)), 5, 1, 1, t(12), "B", False)]
    merged = [(0, 1, 7, t(0), None, 60, 7, 7, t(0), None, False)] * 2
    stored = spark.createDataFrame(records + merged, schemas.STATE.simpleString().removeprefix("struct<")[:-1] + ",sourceFile:string,expired:boolean")
    got = sessions.stored_sessions(stored)
    assert got.select("startSession", "endSession", "duration", "upTx", "downTx").collect() == [
        (t(0).replace(tzinfo=None), t(9).replace(tzinfo=None), 135, 165, 25)]
    assert plan_text(spark, got).count(") Exchange") == 1


def test_loading_keeps_no_copy_of_the_batch(spark, staged, monkeypatch):
    def no_copy(*_):
        raise AssertionError("the batch was kept in memory or on disk")
    monkeypatch.setattr(type(staged), "persist", no_copy)
    wh = loading.new_warehouse(spark, "test-no-copy")
    loading.load_batch(wh, staged, 0)
    assert wh.read("quarantine", "staging").count() == normalize.staging_rejects(staged).count()


def test_gathered_staging_rows_are_written_where_they_are(spark, staged):
    wh = loading.new_warehouse(spark, "test-gathered")
    day = batches_by_day(staged)[0].repartition(4)
    loading.append_staging(wh, day, 0, gathered=True)
    assert len(loading.read_staging(wh).inputFiles()) == 4
    assert loading.read_staging(wh).count() == day.count()


def test_gathered_states_are_written_where_they_are(spark, sf001):
    wh = loading.new_warehouse(spark, "test-gathered-states")
    states = tables.session_states(spark, sf001).where("idPSX = 3").repartition(4)
    day = states.where(day_key("created_at") == states.select(F.max(day_key("created_at"))).first()[0])
    loading.seed_states(wh, day, 0, gathered=True)
    assert len(loading.read_states(wh).inputFiles()) == 4
    assert loading.read_states(wh).count() == day.count()
