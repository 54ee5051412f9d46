"""Deduplication and mergeable session states.

A session's values are built from three merge functions: the minimum start, the
end carried by the latest-arriving closing record, and the sums of the counters.
All three are associative, so states of any split of the records (per batch,
per day, per file) merge into the same final session.  That is what lets the
state layer grow by appending and be compacted or finalized at any time.

Both aggregations run with Spark's partial (map-side) aggregation, so a hot
record key (a redelivery storm) or a hot session is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.config import DELIVERY_ORDER, END_ORDER, RECORD_KEY, SESSION_KEY, WAREHOUSE_ZONE
from flowmart.functions.times import day_key, day_key_of_date
from flowmart.schemas import END_STRUCT

MODES = ("deduplicated", "as_delivered")


def latest_record_dedup(records: DataFrame) -> DataFrame:
    """One row per record key: the latest delivery wins.

    Deliveries compete on ``created_at``, then ``upTx``, ``downTx``, ``duration`` and
    ``endSession``, all descending with nulls last.  That covers every non-key
    column, so the winner is fully determined and exact repeats collapse.

    When ``records`` carries a ``valid`` flag (``normalize.flagged_records``),
    invalid rows take part without a bid and keys with no valid delivery are
    dropped after the aggregate.
    """
    bid = F.struct(*DELIVERY_ORDER)
    if "valid" in records.columns:
        bid = F.when(F.col("valid"), bid)
    winner = F.max(bid).alias("_w")
    return (
        records.groupBy(*RECORD_KEY).agg(winner)
        .where(F.col("_w").isNotNull())
        .select(
            "idSession", "idPSX", "idSubscriber", "startSession",
            F.col("_w.endSession").alias("endSession"),
            F.col("_w.duration").alias("duration"),
            F.col("_w.upTx").alias("upTx"),
            F.col("_w.downTx").alias("downTx"),
            "sourceFile",
            F.col("_w.created_at").alias("created_at"),
        )
    )


def valid_only(records: DataFrame) -> DataFrame:
    """The valid rows of flagged records (records without a flag are all valid)."""
    return records.where("valid").drop("valid") if "valid" in records.columns else records


def end_candidate() -> Column:
    """The record's bid for its session's end: the ordering struct, or null while open."""
    return F.when(F.col("endSession").isNotNull(), F.struct(*END_ORDER))


def record_states(records: DataFrame, *extra_keys: str) -> DataFrame:
    """One state row per typed record, in the state layer's shape."""
    return records.select(
        *extra_keys, *SESSION_KEY,
        "startSession",
        end_candidate().alias("endSession"),
        F.col("duration").cast("long").alias("duration"),
        F.col("upTx").cast("long").alias("upTx"),
        F.col("downTx").cast("long").alias("downTx"),
        "created_at",
    )


def merge_states(states: DataFrame, keys=SESSION_KEY, keep_created_at: bool = False) -> DataFrame:
    """Merge state rows per key with the three merge functions."""
    aggs = [
        F.min("startSession").alias("startSession"),
        F.max("endSession").alias("endSession"),
        F.sum("duration").alias("duration"),
        F.sum("upTx").alias("upTx"),
        F.sum("downTx").alias("downTx"),
    ]
    if keep_created_at:
        aggs.append(F.max("created_at").alias("created_at"))
    return states.groupBy(*keys).agg(*aggs)


def finalize(merged: DataFrame) -> DataFrame:
    """Unwrap the end struct of merged states into the session's end time."""
    return merged.select(
        *SESSION_KEY, "startSession",
        F.col("endSession.endSession").alias("endSession"),
        "duration", "upTx", "downTx",
    )


def session_partials(records: DataFrame, zone: str = WAREHOUSE_ZONE, mode: str = "deduplicated") -> DataFrame:
    """One state row per (ingest day, session) of a batch of typed records."""
    rows = latest_record_dedup(records) if mode == "deduplicated" else valid_only(records)
    states = record_states(rows.withColumn("ingest_day", day_key("created_at", zone)), "ingest_day")
    return merge_states(states, ("ingest_day", *SESSION_KEY))


def session_finalize(records: DataFrame, states: DataFrame | None = None, mode: str = "deduplicated") -> DataFrame:
    """Final sessions from typed records and, optionally, earlier stored states.

    In ``deduplicated`` mode each record key counts once; in ``as_delivered`` mode
    every delivered record counts, redeliveries included.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    rows = latest_record_dedup(records) if mode == "deduplicated" else valid_only(records)
    parts = record_states(rows).drop("created_at")
    if states is not None:
        parts = parts.unionByName(states.select(*parts.columns))
    return finalize(merge_states(parts))


def session_arrivals(records: DataFrame, states: DataFrame) -> DataFrame:
    """Final sessions with ``last_arrival``, the latest ingestion of any of their records or states.

    The winning delivery of a record is its latest one, so its ``created_at`` also
    stands for the deliveries it replaced.
    """
    parts = record_states(latest_record_dedup(records))
    merged = merge_states(parts.unionByName(states.select(*parts.columns)), keep_created_at=True)
    return merged.withColumns({"endSession": F.col("endSession.endSession"), "last_arrival": F.col("created_at")}) \
                 .drop("created_at")


def session_changes(records: DataFrame, states: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Per ingestion day, the sessions that are new or whose merged values changed, with their values after it.

    A record counts from the day it arrives until a later delivery replaces it, so
    each day adds the difference to the delivery before.  An end that is replaced
    later holds only for the days in between; all others hold from their day on.
    Both windows see one row per day of a record or session, however often it was
    delivered.
    """
    bid = F.struct(*DELIVERY_ORDER)
    versions = (
        records.groupBy(*RECORD_KEY, day_key("created_at", zone).alias("day"))
        .agg(F.max(F.when(F.col("valid"), bid) if "valid" in records.columns else bid).alias("_w"))
        .where(F.col("_w").isNotNull())
    )
    of_record = Window.partitionBy(*RECORD_KEY).orderBy("day")
    versions = versions.select(
        *RECORD_KEY, "day", "_w.*", F.lag("_w").over(of_record).alias("_before"),
        F.lead("day").over(of_record).alias("_replaced"))

    def gain(c: str) -> Column:
        return (F.col(c).cast("long") - F.coalesce(F.col(f"_before.{c}").cast("long"), F.lit(0))).alias(c)

    replaced = F.col("_replaced").isNotNull()
    no_end = F.lit(None).cast(END_STRUCT)
    arrived = versions.select(
        *SESSION_KEY, "day", "startSession", F.when(~replaced, end_candidate()).alias("lasting"),
        no_end.alias("passing"), gain("duration"), gain("upTx"), gain("downTx"))
    last_day = F.date_sub(F.to_date(F.col("_replaced").cast("string"), "yyyyMMdd"), 1)
    days = F.sequence(F.to_date(F.col("day").cast("string"), "yyyyMMdd"), last_day)
    none = F.lit(0).cast("long")
    passing = versions.where(replaced & F.col("endSession").isNotNull()).select(
        *SESSION_KEY, F.explode(days).alias("_date"), "startSession", end_candidate().alias("passing")).select(
        *SESSION_KEY, day_key_of_date("_date").alias("day"), "startSession", no_end.alias("lasting"), "passing",
        none.alias("duration"), none.alias("upTx"), none.alias("downTx"))
    stored = states.select(
        *SESSION_KEY, day_key("created_at", zone).alias("day"), "startSession", F.col("endSession").alias("lasting"),
        no_end.alias("passing"), "duration", "upTx", "downTx")
    daily = arrived.unionByName(passing).unionByName(stored).groupBy(*SESSION_KEY, "day").agg(
        F.min("startSession").alias("startSession"), F.max("lasting").alias("lasting"), F.max("passing").alias("passing"),
        *[F.sum(c).alias(c) for c in ("duration", "upTx", "downTx")])

    of_session = Window.partitionBy(*SESSION_KEY).orderBy("day")
    so_far = of_session.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = daily.select(
        "day", *SESSION_KEY, F.min("startSession").over(so_far).alias("startSession"),
        F.greatest(F.max("lasting").over(so_far), F.col("passing"))["endSession"].alias("endSession"),
        *[F.sum(c).over(so_far).alias(c) for c in ("duration", "upTx", "downTx")])
    values = F.struct("startSession", "endSession", "duration", "upTx", "downTx")
    before = F.lag(values).over(of_session)
    change = F.when(before.isNull(), "new").when(~before.eqNullSafe(values), "changed")
    return after.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "day", *SESSION_KEY, "change", "startSession", "endSession", "duration", "upTx", "downTx")


def session_start(records: DataFrame) -> DataFrame:
    """Earliest start of each session."""
    return records.groupBy(*SESSION_KEY).agg(F.min("startSession").alias("startSession"))


def session_end(records: DataFrame) -> DataFrame:
    """End carried by each session's latest-arriving closing record, null while open."""
    return (
        records.groupBy(*SESSION_KEY)
        .agg(F.max(end_candidate()).alias("_end"))
        .select(*SESSION_KEY, F.col("_end.endSession").alias("endSession"))
    )


def session_totals(records: DataFrame) -> DataFrame:
    """Sums of duration and traffic per session, as bigint."""
    return records.groupBy(*SESSION_KEY).agg(
        F.sum(F.col("duration").cast("long")).alias("duration"),
        F.sum(F.col("upTx").cast("long")).alias("upTx"),
        F.sum(F.col("downTx").cast("long")).alias("downTx"),
    )


def state_compaction(states: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Merge each session's states within their ingestion day; merged results do not change.

    States stored with their ``ingest_day`` keep it; otherwise it is the day of ``created_at``.
    """
    keyed = states if "ingest_day" in states.columns else states.withColumn("ingest_day", day_key("created_at", zone))
    return merge_states(keyed, ("ingest_day", *SESSION_KEY), keep_created_at=True)


def record_rows(records: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Records, each there once (``latest_record_dedup``), in the stored state layer's shape.

    A row keeps the record's own end and counters, so a later correction can take
    any of them back; ``sourceFile`` completes the record's key.
    """
    return record_states(records.withColumn("ingest_day", day_key("created_at", zone)), "ingest_day", "sourceFile") \
        .withColumn("expired", F.lit(False))


def merged_rows(states: DataFrame) -> DataFrame:
    """States that already sum up several records, in the stored state layer's shape; each of them counts."""
    return states.withColumns({"sourceFile": F.lit(None).cast("string"), "expired": F.lit(False)})


#: Final sessions of the stored state layer ``{states}``.  Of a record's rows the latest delivery wins, whatever
#: the order in which they were stored, but nothing replaces a record that had expired when it came again.
#: States that sum up records have no source file and all count.  The layer is read once and its rows are
#: dealt by session, so both groupings find theirs together and the rows move only once.
SESSIONS_OF_STATES = """
SELECT idPSX, idSession, idSubscriber, min(startSession) AS startSession, max(s.endSession).endSession AS endSession,
       sum(s.duration) AS duration, sum(s.upTx) AS upTx, sum(s.downTx) AS downTx
FROM (
  SELECT idPSX, idSession, idSubscriber, startSession,
         CASE WHEN sourceFile IS NULL
              THEN struct(max(endSession) AS endSession, sum(duration) AS duration, sum(upTx) AS upTx, sum(downTx) AS downTx)
              ELSE struct(max(w).endSession AS endSession, max(w).duration AS duration, max(w).upTx AS upTx, max(w).downTx AS downTx)
         END AS s
  FROM (
    SELECT idPSX, idSession, idSubscriber, startSession, sourceFile, endSession, duration, upTx, downTx,
           struct(expired, created_at, upTx, downTx, duration, endSession) AS w
    FROM (SELECT * FROM {states} DISTRIBUTE BY idPSX, idSession, idSubscriber)
  )
  GROUP BY idPSX, idSession, idSubscriber, startSession, sourceFile
)
GROUP BY idPSX, idSession, idSubscriber
"""


def stored_sessions(stored: DataFrame) -> DataFrame:
    """Final sessions of the stored state layer."""
    return stored.sparkSession.sql(SESSIONS_OF_STATES, states=stored)


def reduced_rows(stored: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """The stored state layer with one row per record, and merged states merged within their ingestion day.

    Its sessions are the same, and stay so whatever is stored later.
    """
    bid = F.max(F.struct("expired", "created_at", "upTx", "downTx", "duration", "endSession")).alias("w")
    records = stored.where("sourceFile IS NOT NULL").groupBy(*RECORD_KEY).agg(bid).select(
        *RECORD_KEY, "w.*", day_key("w.created_at", zone).alias("ingest_day"))
    merged = merged_rows(state_compaction(stored.where("sourceFile IS NULL"), zone))
    return merged.unionByName(records)
