"""From raw staged records to typed records.

A staged record keeps its times as text and its counters in the switch's units.
Normalizing parses both times, cuts them to whole seconds and converts bit
counters to bytes, one record at a time, before anything is summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.config import BIT_SWITCHES, WAREHOUSE_ZONE
from flowmart.functions.times import parse_best_effort

RECORD_COLUMNS = (
    "idSession", "idPSX", "idSubscriber", "startSession", "endSession",
    "duration", "upTx", "downTx", "sourceFile", "created_at",
)


def bits_to_bytes(counter: str, bit_switches=BIT_SWITCHES) -> Column:
    """A counter divided by 8, truncating toward zero, on bit-counting switches."""
    return (
        F.when(F.col("idPSX").isin(list(bit_switches)), F.expr(f"`{counter}` div 8"))
        .otherwise(F.col(counter))
        .cast("long")
    )


def unit_normalization(df: DataFrame, bit_switches=BIT_SWITCHES) -> DataFrame:
    """Convert ``upTx`` and ``downTx`` of bit-counting switches to bytes, per record."""
    return df.withColumns({
        "upTx": bits_to_bytes("upTx", bit_switches),
        "downTx": bits_to_bytes("downTx", bit_switches),
    })


def ingest_timestamp(df: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Default a missing ``created_at`` to the load clock; existing times are kept.

    ``now`` is injectable so a retried load stamps the same time; by default it is
    the query's current timestamp.
    """
    clock = F.current_timestamp() if now is None else (now if isinstance(now, Column) else F.lit(now))
    return df.withColumn("created_at", F.coalesce(F.col("created_at"), clock.cast("timestamp")))


def parse_staging_times(stg: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Add parsed ``start_ts`` and ``end_ts`` and a ``valid`` flag to raw staged records.

    A record is valid when its start parses and its end is null, empty or parses.
    """
    start = parse_best_effort("startSession", zone)
    end = parse_best_effort("endSession", zone)
    end_open = F.col("endSession").isNull() | (F.col("endSession") == "")
    return (
        stg.withColumns({"start_ts": start, "end_ts": end})
        .withColumn("valid", F.col("start_ts").isNotNull() & (end_open | F.col("end_ts").isNotNull()))
    )


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected raw records, with the reason, of records already passed through ``parse_staging_times``."""
    reason = (
        F.when(F.col("start_ts").isNull(), F.lit("startSession does not parse"))
        .otherwise(F.lit("endSession does not parse"))
    )
    return parsed.where(~F.col("valid")).withColumn("reason", reason).drop("start_ts", "end_ts", "valid")


def _typed(flagged: DataFrame, bit_switches) -> DataFrame:
    return unit_normalization(
        flagged.where("valid")
        .drop("startSession", "endSession")
        .withColumnsRenamed({"start_ts": "startSession", "end_ts": "endSession"}),
        bit_switches,
    ).select(*RECORD_COLUMNS)


def flagged_records(stg: DataFrame, zone: str = WAREHOUSE_ZONE, bit_switches=BIT_SWITCHES) -> DataFrame:
    """Every staged record typed, with its ``valid`` flag and without filtering.

    Consumers that aggregate can test ``valid`` inside their aggregate instead of
    filtering first.  A filter on the parsed times would be pushed below the
    projection by the optimizer and parse every time twice; this way each time
    is parsed once.
    """
    typed = (
        parse_staging_times(stg, zone)
        .drop("startSession", "endSession")
        .withColumnsRenamed({"start_ts": "startSession", "end_ts": "endSession"})
    )
    return unit_normalization(typed, bit_switches).select(*RECORD_COLUMNS, "valid")


def ods_normalize(stg: DataFrame, zone: str = WAREHOUSE_ZONE, bit_switches=BIT_SWITCHES) -> DataFrame:
    """Typed records of the valid staged records, repeats included; invalid ones are left out."""
    return _typed(parse_staging_times(stg, zone), bit_switches)


def staging_rejects(stg: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Staged records whose times do not parse, unchanged, with the reason, for quarantine."""
    return rejects_of(parse_staging_times(stg, zone))


def split_staging(stg: DataFrame, zone: str = WAREHOUSE_ZONE, bit_switches=BIT_SWITCHES):
    """``(typed valid records, rejected raw records)`` of one staging batch."""
    return ods_normalize(stg, zone, bit_switches), staging_rejects(stg, zone)
