"""Jobs over a directory of switch log files: discovery, scans, typing, replay and backfill.

``log_replay_publish`` is the producer side of the warehouse as a Spark job:
discover the six feeds' files, read both dialects, repair the header, validate
and localize each record, quarantine the rejects, and emit one JSON message per
valid record with its source path.  ``resumable_ingest`` in ``flowmart.streaming``
runs the same steps as a stream that resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.config import LOG_COLUMNS, SESSION_KEY, WAREHOUSE_ZONE
from flowmart.functions.text import base_name
from flowmart.functions.times import slot_from_name, time_rebase
from flowmart.operators import logs, messages, normalize
from flowmart.plans.commit_log import CommitLog
from flowmart.plans.warehouse import clustered_write
from flowmart.sources import logfiles
from flowmart.workspace import fresh_folder

RECORD_FIELDS = ("idSession", "idPSX", "idSubscriber", "startSession", "endSession",
                 "duration", "upTx", "downTx", "sourceFile")

# Backfill shift: 2025-05-12 replayed as 2025-06-01 (both Moscow midnights), 20 days.
BACKFILL_SECONDS = 20 * 86400


def log_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Every log file of the six feeds under ``root`` with its feed, switch and slot."""
    return logs.discover(logfiles.list_files(spark, root))


def scan_pipe_logs(spark: SparkSession, root: str) -> DataFrame:
    return logfiles.scan_logs(spark, root, "txt").select("sourceFile", *LOG_COLUMNS)


def scan_comma_logs(spark: SparkSession, root: str) -> DataFrame:
    return logfiles.scan_logs(spark, root, "csv").select("sourceFile", *LOG_COLUMNS)


def scanned_feeds(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Data lines of both dialects, matched by column name."""
    return logfiles.scan_logs(spark, root, "txt").unionByName(logfiles.scan_logs(spark, root, "csv"))


def header_repair(spark: SparkSession, root: str) -> DataFrame:
    """Both dialects' data lines with ``Duartion`` renamed to ``Duration``."""
    raw = scan_pipe_logs(spark, root).unionByName(scan_comma_logs(spark, root))
    return logfiles.header_repair(raw)


def typed_feeds(scanned: DataFrame, zone=WAREHOUSE_ZONE) -> DataFrame:
    """Scanned lines typed as records with a ``valid`` flag; times are wall time in ``zone``
    (one zone name, or a mapping from feed name to zone)."""
    return logs.type_fields(scanned, F.col("well_formed"), zone)


def feed_union(spark: SparkSession, root: str, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Valid records of every feed of both dialects, duplicates kept; counters in source units."""
    return typed_feeds(scanned_feeds(spark, root), zone).where("valid").select(*RECORD_FIELDS)


def line_rejects(typed: DataFrame) -> DataFrame:
    """Invalid lines with their file, number and raw fields, for quarantine."""
    return typed.where(~F.col("valid")).select("file_uri", "sourceFile", "line_no", "line", "raw")


def publish_messages(typed: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """``(df_file, value)`` messages of the valid typed lines; counters keep their units."""
    valid = typed.where("valid").withColumn("df_file", F.col("file_path"))
    return messages.encode(valid, zone=zone)


def with_file_path(scanned: DataFrame) -> DataFrame:
    """Add the file's full path, decoded (Spark reports it URL-encoded)."""
    return scanned.withColumn(
        "file_path", F.url_decode(F.replace(F.col("file_uri"), F.lit("+"), F.lit("%2B"))))


def log_replay_publish(spark: SparkSession, root: str, zone: str = WAREHOUSE_ZONE,
                       quarantine_path: str | None = None, bookmark_path: str | None = None) -> DataFrame:
    """Messages of every valid line of the six feeds' files under ``root``.

    Only files whose names are those of a known feed are read; invalid lines go to
    ``quarantine_path`` with their file; the last slot of the files read is
    recorded at ``bookmark_path`` so that a later run can resume after it.
    """
    typed = typed_feeds(with_file_path(scanned_feeds(spark, root)), zone)
    known = typed.where(logs.known_feed_file("file_path"))
    if quarantine_path:
        line_rejects(known).write.mode("append").parquet(quarantine_path)
    if bookmark_path:
        files = logs.discover(logfiles.list_files(spark, root))
        files.agg(F.max("slot").alias("last_slot")).write.mode("overwrite").parquet(bookmark_path)
    return publish_messages(known, zone)


LEDGER = "slot timestamp, run int, files bigint, messages bigint, rejected bigint"


def replay_by_slot(spark: SparkSession, root: str, send: Callable[[DataFrame], None], ledger_path: str,
                   quarantine_path: str, run: int = 1, zone: str = WAREHOUSE_ZONE) -> None:
    """Send the log files under ``root`` one ten-minute slot at a time, oldest first.

    ``send`` takes a slot's messages and returns once they are out, for example
    ``lambda m: write_kafka(m, servers, topic)``.  Only then is the slot entered in the
    ledger, from which a later run resumes: a slot that broke off is sent again whole.
    The files of all open slots are read and checked together beforehand, and their
    messages stored by slot, so that a slot costs no more than its sending.
    Invalid lines go to quarantine with their file and number, each once however many runs it takes.
    """
    done = CommitLog(spark, ledger_path)
    entries = done.entries()
    finished = spark.createDataFrame([(int(entry.split("-")[0]),) for _, entry in entries], "slot long")
    files = logs.discover(logfiles.list_files(spark, root)).select(F.unix_seconds("slot").alias("slot"))
    scanned = with_file_path(scanned_feeds(spark, root)).where(logs.known_feed_file("file_path"))
    typed = typed_feeds(scanned.withColumn("slot", _slot_seconds("file_path")).where("slot IS NOT NULL")
                        .join(finished, "slot", "left_anti"), zone).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects, earlier = line_rejects(typed), _stored(spark, quarantine_path)
        if earlier is not None:
            rejects = rejects.join(earlier, ["file_uri", "line_no", "line"], "left_anti").select(*rejects.columns)
        rejects.write.mode("append").parquet(quarantine_path)
        ready = f"{fresh_folder(spark, 'slot-messages')}/messages"
        clustered_write(publish_messages(typed, zone).withColumn("slot", _slot_seconds("df_file")), ready, ("slot",))
        lines = typed.groupBy("slot").agg(F.count_if("valid").alias("messages"), F.count_if(~F.col("valid")).alias("rejected"))
        slots = (files.where("slot IS NOT NULL").join(finished, "slot", "left_anti").groupBy("slot").agg(F.count(F.lit(1)).alias("files"))
                 .join(lines, "slot", "left").fillna(0).orderBy("slot").collect())
    finally:
        typed.unpersist()
    by_slot = spark.read.schema("df_file string, value string, slot long").parquet(ready)
    for number, slot in enumerate(slots, max((n for n, _ in entries), default=-1) + 1):
        send(by_slot.where(F.col("slot") == slot.slot).drop("slot"))
        done.add(f"{slot.slot}-{run}-{slot.files}-{slot.messages}-{slot.rejected}", number)


def _slot_seconds(path: str) -> Column:
    return F.unix_seconds(slot_from_name(base_name(path)))


def slot_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The finished slots of all runs, with their files, messages and rejected lines."""
    rows = [[int(n) for n in entry.split("-")] for _, entry in CommitLog(spark, ledger_path).entries()]
    return spark.createDataFrame([(dt.datetime.fromtimestamp(r[0], dt.timezone.utc), *r[1:]) for r in rows], LEDGER)


def backfill_replay(spark: SparkSession, root: str, shift_seconds: int = BACKFILL_SECONDS,
                    zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Sessions of archived log files replayed ``shift_seconds`` later, as a backfill.

    Every valid line counts (repeats included); bit counters are divided per line;
    a session's end comes from the closing line of the latest slot, ties to the
    greatest end.  The merge is associative, so slots may be processed in any
    grouping; in time order the result is the same as all at once.
    """
    typed = typed_feeds(scanned_feeds(spark, root), zone).where("valid")
    shifted = normalize.unit_normalization(typed).withColumns({
        "startSession": time_rebase("startSession", shift_seconds),
        "endSession": time_rebase("endSession", shift_seconds),
        "slot": slot_from_name("sourceFile", zone),
    })
    closing = F.when(F.col("endSession").isNotNull(), F.struct("slot", "endSession"))
    return (
        shifted.groupBy(*SESSION_KEY)
        .agg(F.min("startSession").alias("startSession"),
             F.max(closing).alias("_end"),
             F.sum(F.col("duration").cast("long")).alias("duration"),
             F.sum("upTx").alias("upTx"), F.sum("downTx").alias("downTx"))
        .select(*SESSION_KEY, "startSession", F.col("_end.endSession").alias("endSession"),
                "duration", "upTx", "downTx")
    )


def last_finished_slot(spark: SparkSession, bookmark_path: str) -> dt.datetime | None:
    """The slot recorded by the last completed replay, or None."""
    stored = _stored(spark, bookmark_path)
    row = None if stored is None else stored.first()
    return None if row is None else row[0]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows stored at ``path``, or None when nothing has been."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
