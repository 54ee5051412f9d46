"""One-row-per-key lookups over the dimension tables.

A dimension table enforces no uniqueness: a line or client exported twice has
two rows.  A lookup keeps the row with the greatest ``created_at``; equal times
fall to the greatest remaining values, compared in column order, so the result
never depends on file or partition order.  Enrichment joins only these lookups,
so joining never multiplies session rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.config import SESSION_KEY, ZERO_UUID
from flowmart.functions.text import normalize_uuid


def latest_per_key(dim: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Reduce ``dim`` to one row per ``key`` with the ``values`` of its latest row."""
    others = [c for c in dim.columns if c not in (key, "created_at")]
    winner = F.max(F.struct("created_at", *others)).alias("_w")
    return dim.groupBy(key).agg(winner).select(key, *[F.col(f"_w.{v}").alias(v) for v in values])


def versions_per_key(dim: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Every export of each ``key`` with the time in which it was the latest one.

    A row holds from ``valid_from`` up to, not including, ``valid_until``; null means
    without limit.  A key's first export also holds for the time before it.
    """
    others = [c for c in dim.columns if c not in (key, "created_at")]
    exports = dim.groupBy(key, "created_at").agg(F.max(F.struct(*others)).alias("_w"))
    order = Window.partitionBy(key).orderBy("created_at")
    later = F.row_number().over(order) > 1
    return exports.select(key, *[F.col(f"_w.{v}").alias(v) for v in values],
                          F.when(later, F.col("created_at")).alias("valid_from"), F.lead("created_at").over(order).alias("valid_until"))


def valid_at(at: str) -> Column:
    """Join condition: the version (of ``versions_per_key``) held at the time ``at``."""
    return (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(at))) & \
           (F.col("valid_until").isNull() | (F.col("valid_until") > F.col(at)))


def _line_dim(subscribers: DataFrame) -> DataFrame:
    return subscribers.select(
        normalize_uuid("idClient").alias("idClient"),
        F.col("idOnPSX").cast("long").alias("idOnPSX"), "status", "created_at")


def subscriber_lookup(subscribers: DataFrame) -> DataFrame:
    """Line number ``idOnPSX`` to ``idClient`` (canonical UUID) and ``status``."""
    return latest_per_key(_line_dim(subscribers), "idOnPSX", ["idClient", "status"])


def line_status(subscribers: DataFrame) -> DataFrame:
    """Each line's current ``status``, trimmed and in lower case, and ``since``, the time of its latest export."""
    latest = latest_per_key(_line_dim(subscribers).withColumn("since", F.col("created_at")), "idOnPSX", ["status", "since"])
    return latest.withColumn("status", F.coalesce(F.lower(F.trim("status")), F.lit("")))


def _client_dim(df: DataFrame) -> DataFrame:
    return df.withColumn("userId", normalize_uuid("userId"))


def tariffs_at_start(sessions: DataFrame, subscribers: DataFrame, clients: DataFrame, plans: DataFrame) -> DataFrame:
    """Each session's client, contract and tariff as exported when it started; unknown clients are on plan 0.

    The exports of one key are few, so each of the three joins is an ordinary one on
    the key that keeps one match per session.
    """
    lines = versions_per_key(_line_dim(subscribers), "idOnPSX", ["idClient"])
    accounts = versions_per_key(_client_dim(clients), "userId", ["contract", "idPlan"]).where(F.col("userId") != ZERO_UUID)
    tariffs = versions_per_key(plans, "id", ["name"])
    known = sessions.select(*SESSION_KEY, "startSession") \
        .join(lines, (F.col("idSubscriber") == F.col("idOnPSX")) & valid_at("startSession"), "left") \
        .select(*SESSION_KEY, "startSession", F.coalesce("idClient", F.lit(ZERO_UUID)).alias("idClient"))
    priced = known.join(accounts, (F.col("idClient") == F.col("userId")) & valid_at("startSession"), "left") \
        .select(*known.columns, F.coalesce("contract", F.lit("")).alias("contract"),
                F.coalesce(F.col("idPlan").cast("long"), F.lit(0).cast("long")).alias("idPlan"))
    return priced.join(tariffs, (F.col("idPlan") == F.col("id")) & valid_at("startSession"), "left") \
        .select(*priced.columns, F.coalesce("name", F.lit("")).alias("planName"))


def client_lookup(clients: DataFrame) -> DataFrame:
    """Client id to ``contract``, ``email`` and ``idPlan``."""
    return latest_per_key(_client_dim(clients), "userId", ["contract", "email", "idPlan"])


def person_lookup(persons: DataFrame) -> DataFrame:
    """Client id to a private client's ``name`` and ``phones`` text."""
    return latest_per_key(_client_dim(persons), "userId", ["name", "phones"])


def company_lookup(companies: DataFrame) -> DataFrame:
    """Client id to a business client's ``name`` and ``phones`` text."""
    return latest_per_key(_client_dim(companies), "userId", ["name", "phones"])


def plan_lookup(plans: DataFrame) -> DataFrame:
    """Plan id to its texts and flag, without its three dates; missing texts become ``''``."""
    lk = latest_per_key(plans, "id", ["name", "description", "enabled", "attrs"])
    return lk.select(
        "id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("enabled", F.lit(False)).alias("enabled"),
        F.coalesce("attrs", F.lit("")).alias("attrs"),
    )


def dimension_keys(dim: DataFrame, key_expr) -> DataFrame:
    """Rows loaded and distinct lookup keys of one dimension, as one row."""
    return dim.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key_expr).alias("keys"))
