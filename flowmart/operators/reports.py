"""Reports over sessions and the mart: traffic rollups, audits and data quality.

Every report is a grouped aggregate with map-side partial aggregation, so a busy
subscriber line or switch is combined inside each task before the shuffle.
Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k merge instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmart.config import DELIVERY_ORDER, END_ORDER, RECORD_KEY, SESSION_KEY, WAREHOUSE_ZONE
from flowmart.functions.times import day_key, day_key_of_date, day_start, slot_from_name

_TRAFFIC = ("duration", "upTx", "downTx")


def _sums(*cols: str):
    return [F.sum(c).cast("long").alias(c) for c in cols]


def daily_switch_traffic(sessions: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Per Moscow start day and switch: sessions, closed sessions, duration and bytes."""
    return (
        sessions.withColumn("day", day_key("startSession", zone))
        .groupBy("day", "idPSX")
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.count("endSession").alias("closed"),
             *_sums(*_TRAFFIC))
    )


def plan_traffic_summary(mart: DataFrame) -> DataFrame:
    """Per tariff: sessions, distinct subscriber lines and bytes; unknown clients fall under plan 0."""
    return mart.groupBy("idPlan", "planName").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("idSubscriber").alias("subscribers"),
        *_sums("upTx", "downTx"))


def client_type_traffic(mart: DataFrame) -> DataFrame:
    """Per client type (null is its own group): sessions, duration and bytes."""
    return mart.groupBy("clientType").agg(F.count(F.lit(1)).alias("sessions"), *_sums(*_TRAFFIC))


def top_subscribers_by_traffic(sessions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` subscriber lines with the most traffic over all their sessions."""
    per_line = sessions.groupBy("idSubscriber").agg(
        F.sum(F.col("upTx") + F.col("downTx")).cast("long").alias("total"),
        F.count(F.lit(1)).alias("sessions"))
    return per_line.orderBy(F.col("total").desc(), F.col("idSubscriber").asc()).limit(k)


def subscriber_daily_usage(sessions: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Per subscriber line and Moscow start day: sessions, seconds and bytes."""
    return (
        sessions.withColumn("day", day_key("startSession", zone))
        .groupBy("idSubscriber", "day")
        .agg(F.count(F.lit(1)).alias("sessions"), *_sums(*_TRAFFIC))
    )


def unknown_subscriber_sessions(sessions: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Sessions whose line is in no subscriber export (an anti join on the line number)."""
    lines = subscribers.select(F.col("idOnPSX").cast("long").alias("_line"))
    return sessions.join(lines, sessions["idSubscriber"].cast("long") == lines["_line"], "left_anti")


def approx_distinct_subscribers(records: DataFrame, zone: str = WAREHOUSE_ZONE, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active lines per Moscow ingestion day and switch (HyperLogLog++)."""
    return (
        records.withColumn("day", day_key("created_at", zone))
        .groupBy("day", "idPSX")
        .agg(F.approx_count_distinct("idSubscriber", rsd).alias("subscribers"))
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed-session duration per switch."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.where(F.col("endSession").isNotNull())
        .groupBy("idPSX").agg(q.alias("_q"))
        .select("idPSX", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def redelivery_audit(records: DataFrame) -> DataFrame:
    """Per source file: record keys delivered twice or more, the extra rows, and the corrected keys.

    ``records`` are staged rows with a parsed ``startSession`` and the raw end text
    in ``endText``.  A key is corrected when its deliveries differ in duration,
    traffic or end text.
    """
    payload = F.struct(F.col("duration"), F.col("upTx"), F.col("downTx"), F.col("endText"))
    per_key = records.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min(payload) != F.max(payload)).alias("corrected"))
    return (
        per_key.where("n >= 2")
        .groupBy("sourceFile")
        .agg(F.count(F.lit(1)).alias("repeated_keys"),
             F.sum(F.col("n") - 1).cast("long").alias("extra_rows"),
             F.count_if("corrected").alias("corrected_keys"))
    )


def layer_reconciliation(flagged: DataFrame) -> DataFrame:
    """Per switch: staged rows, valid rows, deduplicated records, sessions and closed sessions.

    ``flagged`` are typed staged rows with a ``valid`` flag; one pass counts every layer.
    """
    per_record = flagged.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("staged"), F.count_if("valid").alias("valid"),
        F.max(F.when(F.col("valid"), F.struct(*DELIVERY_ORDER))).alias("_w"))
    per_session = per_record.groupBy(*SESSION_KEY).agg(
        F.sum("staged").alias("staged"), F.sum("valid").alias("valid"), F.count("_w").alias("records"),
        F.count("_w.endSession").alias("ends"))
    return per_session.groupBy("idPSX").agg(
        *_sums("staged", "valid", "records"),
        F.count_if(F.col("records") > 0).alias("sessions"), F.count_if(F.col("ends") > 0).alias("closed"))


def mode_difference_audit(flagged: DataFrame, states: DataFrame) -> DataFrame:
    """Sessions whose totals or end differ between the two counting modes, side by side.

    One pass over the typed staged rows keeps, per record, the winning delivery and
    the sums of all deliveries (columns ``all_*``); stored states count alike in both.
    """
    valid = F.col("valid")
    per_record = flagged.groupBy(*RECORD_KEY).agg(
        F.max(F.when(valid, F.struct(*DELIVERY_ORDER))).alias("_w"),
        *[F.sum(F.when(valid, F.col(c).cast("long"))).alias(f"all_{c}") for c in _TRAFFIC],
        F.max(F.when(valid & F.col("endSession").isNotNull(), F.struct(*END_ORDER))).alias("all_endSession"),
    ).where(F.col("_w").isNotNull())
    every = [f"all_{c}" for c in (*_TRAFFIC, "endSession")]
    parts = per_record.select(*SESSION_KEY, *every, "sourceFile", "startSession", "_w.*").select(
        *SESSION_KEY, *[F.col(c).cast("long").alias(c) for c in _TRAFFIC],
        F.when(F.col("endSession").isNotNull(), F.struct(*END_ORDER)).alias("endSession"), *every)
    stored = states.select(
        *SESSION_KEY, *_TRAFFIC, "endSession", *[F.col(c).alias(f"all_{c}") for c in (*_TRAFFIC, "endSession")])
    merged = parts.unionByName(stored).groupBy(*SESSION_KEY).agg(
        *_sums(*_TRAFFIC), F.max("endSession")["endSession"].alias("endSession"),
        *_sums(*every[:-1]), F.max("all_endSession")["endSession"].alias("all_endSession"))
    same = F.struct(*_TRAFFIC, "endSession").eqNullSafe(F.struct(*[F.col(e).alias(e[4:]) for e in every]))
    return merged.where(~same)


def quarantine_report(staging_flagged: DataFrame, messages_decoded: DataFrame, lines_flagged: DataFrame) -> DataFrame:
    """Inspected and rejected records per input source: 'staging', 'message', 'log'."""
    def one(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("rejected")) \
                 .select(F.lit(source).alias("source"), "rows", "rejected")
    return one(staging_flagged, "staging").unionByName(one(messages_decoded, "message")) \
        .unionByName(one(lines_flagged, "log"))


def hour_key(ts, zone: str = WAREHOUSE_ZONE):
    """The ``yyyyMMddHH`` integer of an instant's hour in ``zone``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, zone))
    hours = F.floor(local_micros / 3_600_000_000)
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int"))
    return (day_key_of_date(day) * 100 + F.pmod(hours, F.lit(24))).cast("long")


def hourly_switch_load(sessions: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Per Moscow start hour and switch: sessions started, closed, seconds and bytes."""
    return (
        sessions.withColumn("hour", hour_key("startSession", zone))
        .groupBy("hour", "idPSX")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count("endSession").alias("closed"), *_sums(*_TRAFFIC))
    )


def client_daily_traffic(mart: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Per client (all its lines; unknown lines under the zero UUID) and Moscow start day:
    lines used, sessions and bytes."""
    return (
        mart.withColumn("day", day_key("startSession", zone))
        .groupBy("idClient", "day")
        .agg(F.count_distinct("idSubscriber").alias("lines"), F.count(F.lit(1)).alias("sessions"),
             *_sums("upTx", "downTx"))
    )


def open_session_backlog(sessions: DataFrame) -> DataFrame:
    """Per switch: sessions still open, the earliest start among them, and their traffic so far.

    A switch whose backlog keeps growing has stopped sending closing records.
    """
    return (
        sessions.where(F.col("endSession").isNull())
        .groupBy("idPSX")
        .agg(F.count(F.lit(1)).alias("open_sessions"),
             F.min("startSession").alias("oldest_start"),
             *_sums(*_TRAFFIC))
    )


def slot_traffic(latest: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Per ten-minute slot and switch: bytes, active lines, sessions, last arrival and the slots missing before it.

    ``latest`` are deduplicated records; a slot is that of the record's source file.
    Records whose file names no slot form one row per switch with a null slot.
    Lines and sessions are counted in steps, so that a busy slot never meets in one task.
    """
    per_session = (
        latest.withColumn("slot", slot_from_name("sourceFile", zone))
        .groupBy("slot", "idPSX", "idSubscriber", "idSession")
        .agg(*_sums("upTx", "downTx"), F.max("created_at").alias("last_arrival"))
    )
    per_line = per_session.groupBy("slot", "idPSX", "idSubscriber").agg(
        *_sums("upTx", "downTx"), F.count(F.lit(1)).alias("sessions"), F.max("last_arrival").alias("last_arrival"))
    slots = per_line.groupBy("slot", "idPSX").agg(
        *_sums("upTx", "downTx"), F.count(F.lit(1)).alias("subscribers"),
        F.sum("sessions").alias("sessions"), F.max("last_arrival").alias("last_arrival"))
    earlier = F.lag("slot").over(Window.partitionBy("idPSX", F.col("slot").isNull()).orderBy("slot"))
    elapsed = F.unix_seconds("slot") - F.unix_seconds(earlier)
    return slots.withColumn("missing_slots", F.when(
        elapsed.isNotNull(), F.greatest(F.floor(elapsed / 600) - 1, F.lit(0)).cast("long")))


def open_session_age(arrivals: DataFrame) -> DataFrame:
    """Open sessions per switch by the time since their last record.

    ``arrivals`` are all sessions with their ``last_arrival``; ages are measured from
    the latest arrival of any session, not from the clock.
    """
    as_of = arrivals.agg(F.max("last_arrival")).scalar()
    hours = (F.unix_micros(as_of) - F.unix_micros("last_arrival")) / 3_600_000_000
    bucket = (F.when(hours < 1, "<1h").when(hours < 6, "1h-6h").when(hours < 24, "6h-24h")
              .when(hours < 72, "1d-3d").otherwise(">=3d"))
    return (
        arrivals.where(F.col("endSession").isNull())
        .groupBy("idPSX", bucket.alias("age_bucket"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def peak_concurrent_sessions(sessions: DataFrame, zone: str = WAREHOUSE_ZONE) -> DataFrame:
    """Per Moscow day and switch: the most sessions running at one instant, and the first such instant.

    A session runs from its start up to its end; an open one for its duration so far.
    Starts and ends are first netted per instant.  A day then holds at most one row per
    second and switch, and begins with the sessions carried over from the days before.
    """
    end = F.coalesce("endSession", F.timestamp_seconds(F.unix_seconds("startSession") + F.col("duration")))
    marks = F.array(
        F.struct(F.col("startSession").alias("at"), F.lit(1).alias("step"), F.lit(True).alias("starts")),
        F.struct(end.alias("at"), F.lit(-1).alias("step"), F.lit(False).alias("starts")),
        F.struct(day_start("startSession", zone).alias("at"), F.lit(0).alias("step"), F.lit(False).alias("starts")))
    instants = (
        sessions.where(end > F.col("startSession")).select("idPSX", F.inline(marks))
        .groupBy("idPSX", "at").agg(F.sum("step").alias("step"), F.max("starts").alias("starts"))
        .withColumn("day", day_key("at", zone))
    )
    earlier_days = Window.partitionBy("idPSX").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        instants.groupBy("idPSX", "day").agg(F.sum("step").alias("net"))
        .select("idPSX", "day", F.coalesce(F.sum("net").over(earlier_days), F.lit(0)).alias("carried"))
    )
    so_far = Window.partitionBy("idPSX", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.withColumn("running", F.sum("step").over(so_far)).join(carried, ["idPSX", "day"])
    best = F.max(F.struct(F.col("running") + F.col("carried"), -F.unix_micros("at")))
    return (
        running.groupBy("day", "idPSX").agg(best.alias("_b"), F.max("starts").alias("starts")).where("starts")
        .select("day", "idPSX", F.col("_b.col1").alias("peak"), F.timestamp_micros(-F.col("_b.col2")).alias("peak_at"))
    )


def subscriber_traffic_spikes(usage: DataFrame, factor: int = 10, min_days: int = 4) -> DataFrame:
    """Days on which a line carried more than ``factor`` times its usual traffic.

    ``usage`` has one row per line and day.  Usual is the line's own median day (the
    lower of two middle ones); lines with fewer than ``min_days`` days are too new to judge.
    """
    line = Window.partitionBy("idSubscriber")
    ranked = usage.select(
        "idSubscriber", "day", (F.col("upTx") + F.col("downTx")).alias("total"),
    ).withColumns({
        "days": F.count(F.lit(1)).over(line),
        "rank": F.row_number().over(line.orderBy("total")),
    })
    middle = F.when(F.col("rank") == F.floor((F.col("days") + 1) / 2), F.col("total"))
    return (
        ranked.withColumn("usual", F.max(middle).over(line))
        .where((F.col("days") >= min_days) & (F.col("total") > 0) & (F.col("total") > factor * F.col("usual")))
        .select("idSubscriber", "day", "total", "usual")
    )


def dimension_integrity(lines: DataFrame, clients: DataFrame, persons: DataFrame,
                        companies: DataFrame, plans: DataFrame) -> DataFrame:
    """Broken references between the lookups, one row per problem and id.

    Lines whose client is unknown, clients whose tariff is unknown, and clients with
    a name neither as a person nor as a company.
    """
    def found(df: DataFrame, problem: str, key: str, target) -> DataFrame:
        return df.select(F.lit(problem).alias("problem"), F.col(key).cast("string").alias("id"),
                         target.cast("string").alias("target"))

    named = persons.select("userId", "name").unionByName(companies.select("userId", "name")).where("name <> ''")
    known_plans = plans.select(F.col("id").cast("long").alias("idPlan"))
    return (
        found(lines.join(clients.select(F.col("userId").alias("idClient")), "idClient", "left_anti"),
              "line_without_client", "idOnPSX", F.col("idClient"))
        .unionByName(found(clients.join(known_plans, "idPlan", "left_anti"),
                           "client_without_plan", "userId", F.col("idPlan")))
        .unionByName(found(clients.join(named, "userId", "left_anti"), "client_without_name", "userId", F.lit(None)))
    )


def blocked_line_traffic(sessions: DataFrame, status: DataFrame) -> DataFrame:
    """Sessions and bytes of lines that are not active, from their latest export on.

    ``status`` is that of ``lookups.line_status``.
    """
    inactive = status.where(F.col("status") != "active")
    used = sessions.join(inactive, (F.col("idSubscriber") == F.col("idOnPSX")) & (F.col("startSession") >= F.col("since")))
    return used.groupBy("idSubscriber", "status").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("startSession").alias("last_start"), *_sums("upTx", "downTx"))


_DAY = 86_400_000_000


def simultaneous_line_use(sessions: DataFrame) -> DataFrame:
    """Periods in which a line was in use on two or more switches at once, and the most switches at one instant.

    Sessions are cut at midnight (UTC), so that a busy line's days are worked on side
    by side; only the periods found are put together again.
    """
    end = F.coalesce("endSession", F.timestamp_seconds(F.unix_seconds("startSession") + F.col("duration")))
    runs = sessions.select("idSubscriber", "idPSX", F.unix_micros("startSession").alias("start"), F.unix_micros(end).alias("end")).where("end > start")
    days = F.sequence(F.floor(F.col("start") / _DAY), F.floor((F.col("end") - 1) / _DAY))
    cut = runs.withColumn("day", F.explode(days))
    steps = F.array(F.struct(F.greatest("start", F.col("day") * _DAY).alias("at"), F.lit(1).alias("step")),
                    F.struct(F.least("end", (F.col("day") + 1) * _DAY).alias("at"), F.lit(-1).alias("step")))

    def counted(changes: DataFrame, *keys: str) -> DataFrame:
        """Changes netted per instant, with the number ``now`` after each and ``before`` it."""
        so_far = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        netted = changes.groupBy(*keys, "at").agg(F.sum("step").alias("step")).where("step != 0")
        return netted.withColumn("now", F.sum("step").over(so_far)).withColumn("before", F.col("now") - F.col("step"))

    per_switch = counted(cut.select("idSubscriber", "idPSX", "day", F.inline(steps)), "idSubscriber", "day", "idPSX")
    switched = per_switch.where("(now > 0) != (before > 0)").withColumn("step", F.when(F.col("now") > 0, 1).otherwise(-1))
    of_day = Window.partitionBy("idSubscriber", "day").orderBy("at")
    periods = (
        counted(switched, "idSubscriber", "day").where("now > 1 OR before > 1")
        .withColumn("period", F.sum(F.expr("int(before < 2)")).over(of_day))
        .groupBy("idSubscriber", "day", "period").agg(F.min("at").alias("start"), F.max("at").alias("end"), F.max("now").alias("most"))
    )
    of_line = Window.partitionBy("idSubscriber").orderBy("start")
    joined = periods.withColumn("new", F.coalesce(F.col("start") > F.lag("end").over(of_line), F.lit(True)).cast("int")) \
                    .withColumn("period", F.sum("new").over(of_line))
    return joined.groupBy("idSubscriber", "period").agg(
        F.timestamp_micros(F.min("start")).alias("from_at"), F.timestamp_micros(F.max("end")).alias("to_at"),
        F.max("most").cast("int").alias("most_switches")).drop("period")
