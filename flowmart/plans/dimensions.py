"""Dictionary layer: full reloads of the six dimensions and their one-row-per-key lookups.

A reload replaces a dimension completely (a new version of its table) and stamps
every row with the load time.  Lookups are rebuilt from the reloaded tables, and
the mart reads the lookups at query time, so after a refresh every session, old
ones included, shows the current attributes.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart.config import ZERO_UUID
from flowmart.functions.text import normalize_uuid
from flowmart.operators import enrich, lookups
from flowmart.operators.normalize import ingest_timestamp
from flowmart.operators.sessions import SESSIONS_OF_STATES
from flowmart.plans.loading import warehouse_sessions
from flowmart.plans.warehouse import STATE_TABLE, Warehouse
from flowmart.sources import dimensions as readers
from flowmart.workspace import load_clock

# Dimension name -> dictionary table.
TABLES = {
    "subscriber": "tc_subscriber_tb",
    "client": "tc_client_tb",
    "physical": "tc_physical_tb",
    "company": "tc_company_tb",
    "plan": "tc_plan_tb",
    "psxattrs": "tc_psxattrs_tb",
}

# Dimension name -> its lookup key column; client ids are compared as canonical UUIDs.
KEYS = {
    "subscriber": "idOnPSX",
    "client": "userId",
    "physical": "userId",
    "company": "userId",
    "plan": "id",
    "psxattrs": "id",
}


def key_expr(name: str):
    key = KEYS[name]
    return normalize_uuid(key) if key == "userId" else F.col(key)

# Lookups refresh at least this often while the warehouse runs.
REFRESH_SECONDS = 300


@dataclass(frozen=True)
class DimensionSources:
    """Paths of the six dimension source files."""

    subscriber: str
    client: str
    physical: str
    company: str
    plan: str
    psxattrs: str
    plan_layout: str = "auto"


def read_source(wh: Warehouse, sources: DimensionSources, name: str) -> DataFrame:
    spark = wh.spark
    if name == "subscriber":
        return readers.read_subscribers(spark, sources.subscriber)
    if name == "client":
        return readers.read_client(spark, sources.client)
    if name == "physical":
        return readers.read_physical(spark, sources.physical)
    if name == "company":
        return readers.read_company(spark, sources.company)
    if name == "plan":
        return readers.read_plans(spark, sources.plan, sources.plan_layout)
    if name == "psxattrs":
        return readers.read_switch_attrs(spark, sources.psxattrs)
    raise ValueError(f"unknown dimension {name}")


def load_dimension(wh: Warehouse, name: str, df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Replace dimension ``name`` with ``df``; returns the table.

    Rows keep the export time a source carries in ``created_at``; rows without one
    are stamped with the load time.
    """
    stamped = ingest_timestamp(df, now or load_clock())
    wh.replace("dict", TABLES[name], stamped)
    return wh.read("dict", TABLES[name])


def dimension(wh: Warehouse, name: str) -> DataFrame:
    return wh.read("dict", TABLES[name])


def build_lookups(wh: Warehouse) -> None:
    """Rebuild the five one-row-per-key lookups from the current dimension tables."""
    built = {
        "subscriber_lookup": lookups.subscriber_lookup(dimension(wh, "subscriber")),
        "client_lookup": lookups.client_lookup(dimension(wh, "client")),
        "person_lookup": lookups.person_lookup(dimension(wh, "physical")),
        "company_lookup": lookups.company_lookup(dimension(wh, "company")),
        "plan_lookup": lookups.plan_lookup(dimension(wh, "plan")),
    }
    for table, df in built.items():
        wh.replace("dict", table, df)
    wh.replace("dict", "client_profiles", line_profiles(wh))


def line_profiles(wh: Warehouse) -> DataFrame:
    """What the mart shows about each subscriber line, from the current lookups."""
    return enrich.client_profiles(*[
        wh.read("dict", f"{name}_lookup") for name in ("subscriber", "client", "person", "company")])


def refresh_dimensions(wh: Warehouse, sources: DimensionSources, now: dt.datetime | None = None) -> DataFrame:
    """Reload all six dimensions, rebuild the lookups, and report rows and keys per dimension.

    A published mart changes over to all of them at once, when everything is built.
    """
    stamp = now or load_clock()
    counts = []
    for name in TABLES:
        table = load_dimension(wh, name, read_source(wh, sources, name), stamp)
        counts.append(lookups.dimension_keys(table, key_expr(name)).select(F.lit(name).alias("dimension"), "*"))
    build_lookups(wh)
    if wh.published("dm", "session_mart"):
        publish_mart(wh)
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


def warehouse_mart(wh: Warehouse, view: str | None = "session_mart") -> DataFrame:
    """The session mart over the warehouse's state layer and current lookups."""
    mart = enrich.enrich_sessions(warehouse_sessions(wh), line_profiles(wh), wh.read("dict", "plan_lookup"))
    if view:
        mart.createOrReplaceTempView(view)
    return mart


MART_VIEW_SQL = """
SELECT s.*, coalesce(c.idClient, '{no_client}') AS idClient, coalesce(c.contract, '') AS contract,
       coalesce(c.email, '') AS email, c.clientType, c.name,
       coalesce(c.phones, CAST(array() AS array<string>)) AS phones, coalesce(c.idPlan, 0L) AS idPlan,
       coalesce(p.name, '') AS planName, coalesce(p.description, '') AS planDescription
FROM ({sessions}) s
LEFT JOIN parquet.`{profiles}` c ON c.idOnPSX = s.idSubscriber
LEFT JOIN parquet.`{plans}` p ON p.id = coalesce(c.idPlan, 0L)
"""


def publish_mart(wh: Warehouse) -> DataFrame:
    """Make the mart the lasting SQL view ``dm.session_mart`` of the catalog, and return it.

    The view reads the state layer anew in each query, so it shows every batch as
    soon as it is loaded.  It names the dictionaries it reads by their versions,
    so a refresh changes all of them for its readers in one step.
    """
    wh.register(*STATE_TABLE)
    wh.publish("dm", "session_mart", MART_VIEW_SQL.format(
        no_client=ZERO_UUID, sessions=SESSIONS_OF_STATES.format(states=".".join(STATE_TABLE)),
        profiles=wh.current_version("dict", "client_profiles"), plans=wh.current_version("dict", "plan_lookup")))
    return wh.spark.table("dm.session_mart")


class LookupRefresher:
    """Reloads the dimensions when the last load is older than ``max_age`` seconds.

    Call ``maybe_refresh`` from the loop that drives the warehouse (for example,
    at the start of each micro-batch); it returns True when it reloaded.
    """

    def __init__(self, wh: Warehouse, sources: DimensionSources, max_age: float = REFRESH_SECONDS,
                 clock=time.monotonic):
        self.wh, self.sources, self.max_age, self.clock = wh, sources, max_age, clock
        self.last: float | None = None

    def maybe_refresh(self) -> bool:
        now = self.clock()
        if self.last is not None and now - self.last < self.max_age:
            return False
        refresh_dimensions(self.wh, self.sources)
        self.last = now
        return True
