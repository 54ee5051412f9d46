"""Loading the warehouse layers: staging, typed records, session states, expiry and compaction.

``load_batch`` is the incremental core.  For one batch of raw staged records it
quarantines rows whose times do not parse, appends the typed records to the
record layer and the records' states to the state layer.  What a batch writes
depends on its own rows alone, and merging the states does not depend on their
order, so any number of writers can load at once, in any order and with retries.
The same function runs on a whole table in batch mode and on each micro-batch
of a stream.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterable
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.config import RECORD_KEY, SESSION_KEY, WAREHOUSE_ZONE
from flowmart.functions.times import day_key
from flowmart.operators import normalize, sessions
from flowmart.plans.warehouse import RECORD_TABLE, STAGING_TABLE, STATE_TABLE, Warehouse
from flowmart.sources import tables
from flowmart.workspace import fresh_folder, load_clock

MOSCOW = dt.timezone(dt.timedelta(hours=3))

STAGING_COLUMNS = ("idSession", "idPSX", "idSubscriber", "startSession", "endSession",
                   "duration", "upTx", "downTx", "sourceFile", "created_at")
RECORD_COLUMNS = STAGING_COLUMNS
STATE_COLUMNS = ("idPSX", "idSession", "idSubscriber", "startSession", "endSession",
                 "duration", "upTx", "downTx", "created_at")

STORED_COLUMNS = (*STATE_COLUMNS, "sourceFile", "expired")

# Expiry defaults: staging and records of the window before 2025-05-16 (Moscow) go after 3 days.
DEFAULT_AS_OF = dt.datetime(2025, 5, 16, tzinfo=MOSCOW)
DEFAULT_TTL = dt.timedelta(days=3)


#: Rewritten rows of several batches are filed under this number, which no batch has.
MERGED_BATCH = 0
#: The writer that batches belong to unless a job names its own.
BATCH_WRITER = "batch"


def append_staging(wh: Warehouse, stg: DataFrame, batch_id: int, zone: str = WAREHOUSE_ZONE,
                   writer: str = BATCH_WRITER, gathered: bool = False) -> None:
    """Append raw records to staging, partitioned by Moscow ingestion day, duplicates kept.

    Each file is sorted by ``created_at``, so expiry and time-range reads can skip
    row groups by their statistics.  Rows read from large files that hold few
    ingestion days are ``gathered``: they need not move before they are written.
    """
    rows = stg.select(*STAGING_COLUMNS).withColumn("ingest_day", day_key("created_at", zone))
    wh.append_batch(*STAGING_TABLE, rows, wh.batch_number(writer, batch_id), partition_by=("ingest_day",), sort_by=("created_at",),
                    gathered=gathered)


def read_staging(wh: Warehouse) -> DataFrame | None:
    df = wh.read(*STAGING_TABLE)
    return None if df is None else df.select(*STAGING_COLUMNS, "ingest_day")


def append_records(wh: Warehouse, records: DataFrame, batch_id: int, zone: str = WAREHOUSE_ZONE) -> None:
    """Append typed records, partitioned by start day and switch and sorted by record key."""
    rows = records.select(*RECORD_COLUMNS).withColumn("start_day", day_key("startSession", zone))
    wh.append_batch(*RECORD_TABLE, rows, batch_id, partition_by=("start_day", "idPSX"), sort_by=RECORD_KEY)


def read_records(wh: Warehouse) -> DataFrame | None:
    df = wh.read(*RECORD_TABLE)
    return None if df is None else df.select(*RECORD_COLUMNS, "start_day")


def line_statement(wh: Warehouse, lines: Iterable[int], first_day: int, last_day: int) -> DataFrame:
    """The latest delivery of each record of the ``lines`` that started from ``first_day`` to ``last_day`` (yyyyMMdd).

    Days are partitions, and within a source file the stored records are in order of
    their line, so a read skips all pages of a file but those that may hold a line.
    """
    wanted = read_records(wh).where(F.col("start_day").between(first_day, last_day) & F.col("idSubscriber").isin(*lines))
    return sessions.latest_record_dedup(wanted)


def append_states(wh: Warehouse, states: DataFrame, batch_id: int, gathered: bool = False) -> None:
    """Append rows of ``sessions.record_rows`` or ``sessions.merged_rows``, partitioned by ingestion day and switch.

    Rows that come from the record layer are ``gathered``: its files hold a switch and day each.
    """
    wh.append_batch(*STATE_TABLE, states, batch_id, partition_by=("ingest_day", "idPSX"), sort_by=SESSION_KEY[1:], gathered=gathered)


def read_states(wh: Warehouse) -> DataFrame | None:
    df = wh.read(*STATE_TABLE)
    return None if df is None else df.select("ingest_day", *STORED_COLUMNS)


def quarantine(wh: Warehouse, source: str, rejects: DataFrame, batch_id: int) -> None:
    wh.append_batch("quarantine", source, rejects, batch_id)


def load_batch(wh: Warehouse, stg: DataFrame, batch_id: int, mode: str = "deduplicated",
               now: dt.datetime | None = None, zone: str = WAREHOUSE_ZONE,
               on_error: str = "quarantine", writer: str = BATCH_WRITER) -> DataFrame:
    """Load one batch of raw staged records into the record and state layers.

    Rejects go to quarantine and typed records, one per key in ``deduplicated`` mode,
    to the record layer.  Each of the two parses the batch anew, which takes less time
    than keeping a parsed copy of it; the states are then built
    from the typed records just written.  Returns the batch's states, merged per ingestion day and session.
    In ``deduplicated`` mode each record has a state of its own, so that whichever
    delivery of it is the latest wins; in ``as_delivered`` mode every record counts.
    With ``on_error='fail'`` a batch holding any record whose times do not parse
    stops before writing anything.
    ``batch_id`` counts the batches of ``writer``; the same batch of the same writer
    counts once, however often and by however many attempts at a time it is loaded.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    batch_id = wh.batch_number(writer, batch_id)
    stamp = F.lit(now or load_clock()).cast("timestamp")
    rejects = normalize.staging_rejects(stg, zone).withColumn("quarantined_at", stamp)
    if on_error == "fail":
        bad = rejects.limit(1).collect()
        if bad:
            raise ValueError(f"batch {batch_id}: staged record does not parse: {bad[0].asDict()}")
    quarantine(wh, "staging", rejects, batch_id)
    if mode == "deduplicated":
        typed = sessions.latest_record_dedup(normalize.flagged_records(stg, zone))
    else:
        typed = normalize.ods_normalize(stg, zone)
    append_records(wh, typed, batch_id, zone)
    records = wh.read(*RECORD_TABLE).where(F.col("batch_id") == batch_id).select(*RECORD_COLUMNS)
    if mode == "deduplicated":
        append_states(wh, sessions.record_rows(records, zone), batch_id, gathered=True)
    else:
        states = sessions.record_states(records.withColumn("ingest_day", day_key("created_at", zone)), "ingest_day")
        append_states(wh, sessions.merged_rows(sessions.state_compaction(states)), batch_id)
    written = wh.read(*STATE_TABLE).where(F.col("batch_id") == batch_id)
    return sessions.state_compaction(written.select("ingest_day", *STATE_COLUMNS), zone)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, label))


def staging_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged records to an empty staging table and read it back."""
    wh = new_warehouse(spark, "staging-append")
    append_staging(wh, tables.staging(spark, folder), batch_id=0)
    return read_staging(wh)


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid typed records, not deduplicated, to the record layer and read them back."""
    wh = new_warehouse(spark, "clustered-write")
    append_records(wh, normalize.ods_normalize(tables.staging(spark, folder)), batch_id=0)
    return read_records(wh)


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged records into a new warehouse; returns the session states written."""
    wh = new_warehouse(spark, "warehouse-load")
    return load_batch(wh, tables.staging(spark, folder), batch_id=0)


def bucketed_states(spark: SparkSession, states: DataFrame, location: str, buckets: int,
                    table: str = "tc_netflow_agg_bucketed", database: str = "dds") -> DataFrame:
    """Store states in a catalog table bucketed (and sorted) by subscriber line.

    A later merge grouped by the session key, which contains ``idSubscriber``,
    reads the buckets as they lie and needs no shuffle.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/_catalog'")
    (states.write.mode("overwrite")
     .bucketBy(buckets, "idSubscriber").sortBy("idSubscriber", "idPSX", "idSession")
     .option("path", f"{location}/{table}")
     .saveAsTable(f"{database}.{table}"))
    return spark.table(f"{database}.{table}")


def subscriber_bucketing(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """States bucketed by line; by default in as many buckets as shuffles have partitions, which grow with the input."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = fresh_folder(spark, "subscriber-bucketing")
    return bucketed_states(spark, tables.session_states(spark, folder), location, buckets)


def expire(wh: Warehouse, as_of: dt.datetime, ttl: dt.timedelta = DEFAULT_TTL,
           zone: str = WAREHOUSE_ZONE) -> None:
    """Expire staging and record-layer rows ``ttl`` after ingestion; states are kept forever.

    Rows with ``created_at + ttl > as_of`` are kept.  Whole ingestion days before
    the boundary are pruned at the scan; the boundary day is filtered by row.  The
    kept rows form a new version, so emptied partitions disappear.  The states of
    expired records are marked, so that a record sent again later changes nothing.
    Run it while no batch is loading.
    """
    cutoff = as_of - ttl
    keep = F.col("created_at") > F.lit(cutoff).cast("timestamp")
    stg = wh.read(*STAGING_TABLE)
    if stg is not None:
        first_day = int(cutoff.astimezone(ZoneInfo(zone)).strftime("%Y%m%d"))
        pruned = stg.where(F.col("ingest_day") >= first_day)
        wh.replace(*STAGING_TABLE, pruned.where(keep), partition_by=("batch_id", "ingest_day"),
                   sort_by=("created_at",))
    ods = wh.read(*RECORD_TABLE)
    if ods is not None:
        wh.replace(*RECORD_TABLE, ods.where(keep), partition_by=("batch_id", "start_day", "idPSX"),
                   sort_by=RECORD_KEY)
    compact_states(wh, zone, expired=~keep)


def retention_expire(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     ttl: dt.timedelta = DEFAULT_TTL) -> DataFrame:
    """Stage and load the records, expire them at ``as_of``, and return staging as kept."""
    wh = new_warehouse(spark, "retention")
    stg = tables.staging(spark, folder)
    append_staging(wh, stg, batch_id=0)
    load_batch(wh, stg, batch_id=0)
    expire(wh, as_of, ttl)
    return read_staging(wh).drop("ingest_day")


def reduce_records(wh: Warehouse) -> None:
    """Rewrite the record layer with one row per record key, the latest delivery."""
    raw = wh.read(*RECORD_TABLE)
    if raw is None:
        return
    latest = sessions.latest_record_dedup(raw.select(*RECORD_COLUMNS))
    wh.replace(*RECORD_TABLE, latest.withColumns({"start_day": day_key("startSession"), "batch_id": F.lit(MERGED_BATCH)}),
               partition_by=("batch_id", "start_day", "idPSX"), sort_by=RECORD_KEY)


def _rows_per_day(wh: Warehouse) -> DataFrame:
    """Rows of each fact layer per day of its partitions."""
    days = (("staging", STAGING_TABLE, "ingest_day"), ("records", RECORD_TABLE, "start_day"), ("states", STATE_TABLE, "ingest_day"))
    counts = [wh.read(*table).groupBy(F.lit(layer).alias("layer"), F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
              for layer, table, day in days if wh.read(*table) is not None]
    return functools.reduce(DataFrame.unionByName, counts)


def maintain(wh: Warehouse, as_of: dt.datetime, ttl: dt.timedelta = DEFAULT_TTL) -> DataFrame:
    """Expire old rows, keep the latest delivery of each record and merge session states.

    Returns the rows of each layer and day before and after.  Sessions stay the
    same, and a second run changes nothing.  Run it while no batch is loading.
    """
    before = _rows_per_day(wh)
    expire(wh, as_of, ttl)
    reduce_records(wh)
    after = _rows_per_day(wh).withColumnRenamed("rows", "rows_after")
    return before.withColumnRenamed("rows", "rows_before").join(after, ["layer", "day"], "left").fillna(0, ["rows_after"])


def nightly_maintenance(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        ttl: dt.timedelta = DEFAULT_TTL) -> DataFrame:
    """Fill a new warehouse with every delivered record and stored state, maintain it, and report the effect."""
    wh, stg = new_warehouse(spark, "maintenance"), tables.staging(spark, folder)
    append_staging(wh, stg, batch_id=0)
    append_records(wh, normalize.ods_normalize(stg), wh.batch_number(BATCH_WRITER, 0))
    seed_states(wh, tables.session_states(spark, folder), batch_id=0)
    return maintain(wh, as_of, ttl)


def compact_states(wh: Warehouse, zone: str = WAREHOUSE_ZONE, expired: Column | None = None) -> None:
    """Write a new version of the state layer with one row per record and merged states merged within their day.

    Records for which ``expired`` holds are marked for good: a later delivery of
    theirs changes nothing.  Run it while no batch is loading, and only after
    batches that will not be retried in ``as_delivered`` mode.
    """
    raw = wh.read(*STATE_TABLE)
    if raw is None:
        return
    reduced = sessions.reduced_rows(raw.drop("batch_id"), zone)
    if expired is not None:
        reduced = reduced.withColumn("expired", F.col("expired") | expired)
    wh.replace(*STATE_TABLE, reduced.withColumn("batch_id", F.lit(MERGED_BATCH)),
               partition_by=("batch_id", "ingest_day", "idPSX"), sort_by=SESSION_KEY[1:])


def seed_states(wh: Warehouse, states: DataFrame, batch_id: int, zone: str = WAREHOUSE_ZONE, gathered: bool = False) -> None:
    """Append stored states that sum up records (for example, of records already expired) to the state layer.

    States of few ingestion days are ``gathered``, as for ``append_staging``.
    """
    days = states.select(*STATE_COLUMNS).withColumn("ingest_day", day_key("created_at", zone))
    append_states(wh, sessions.merged_rows(days), wh.batch_number("stored states", batch_id), gathered)


def warehouse_sessions(wh: Warehouse) -> DataFrame:
    """Final sessions of the state layer."""
    return sessions.stored_sessions(read_states(wh))
