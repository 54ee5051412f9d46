"""The session mart and the lookups it is built from.

``session_mart`` is the warehouse's main product: every session merged from the
stored states and the staged records, aggregated first and enriched after, one
row per session.  It is registered as a SQL view so that dashboards and ad hoc
SQL read the same definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.config import SESSION_KEY, ZERO_UUID
from flowmart.operators import enrich, lookups
from flowmart.plans.sessions import session_finalize
from flowmart.sources import tables

MART_VIEW = "session_mart"


def subscriber_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.subscriber_lookup(tables.subscribers(spark, folder))


def client_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.client_lookup(tables.clients(spark, folder))


def person_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.person_lookup(tables.persons(spark, folder))


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.company_lookup(tables.companies(spark, folder))


def plan_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.plan_lookup(tables.plans(spark, folder))


def client_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber line: client id, contract, email, type, name, phones and plan id."""
    return enrich.client_profiles(
        subscriber_lookup(spark, folder), client_lookup(spark, folder),
        person_lookup(spark, folder), company_lookup(spark, folder))


def build_mart(spark: SparkSession, folder: str, mode: str = "deduplicated") -> DataFrame:
    sessions = session_finalize(spark, folder, mode=mode)
    return enrich.enrich_sessions(sessions, client_profiles(spark, folder), plan_lookup(spark, folder))


def session_mart(spark: SparkSession, folder: str, mode: str = "deduplicated",
                 view: str | None = MART_VIEW) -> DataFrame:
    """The enriched session mart, also registered as the temporary view ``view``."""
    mart = build_mart(spark, folder, mode)
    if view:
        mart.createOrReplaceTempView(view)
    return mart


def as_delivered_session_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart with every delivered record counted, redeliveries included."""
    return session_mart(spark, folder, mode="as_delivered", view="session_mart_as_delivered")


def recent_closed_sessions(spark: SparkSession, folder: str, k: int = 1000) -> DataFrame:
    """The ``k`` most recently started closed sessions of the mart."""
    return most_recent_closed(session_mart(spark, folder), k)


def most_recent_closed(mart: DataFrame, k: int) -> DataFrame:
    """The ``k`` closed sessions that started last, ties to smaller keys.

    ``orderBy(...).limit(k)`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its best ``k`` rows and only those are merged, never a global sort.
    """
    return (
        mart.where(F.col("endSession").isNotNull())
        .orderBy(F.col("startSession").desc(), *[F.col(c).asc() for c in SESSION_KEY])
        .limit(k)
    )


def _per_session(spark: SparkSession, folder: str, lines: DataFrame, **defaults) -> DataFrame:
    """Session keys with the values of their line; an unknown line gets the defaults.

    Values are looked up once per line, so the many sessions of unknown lines never
    meet under one client id.
    """
    side = lines.select(F.col("idOnPSX").alias("_line"), *defaults)
    return (
        session_finalize(spark, folder).select(*SESSION_KEY)
        .join(side, F.col("idSubscriber").cast("long") == F.col("_line"), "left")
        .select(*SESSION_KEY, *[F.coalesce(F.col(c), F.lit(value)).alias(c) for c, value in defaults.items()])
    )


def lookup_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's client id through its line, the zero UUID on a miss."""
    return _per_session(spark, folder, subscriber_lookup(spark, folder), idClient=ZERO_UUID)


def lookup_client(spark: SparkSession, folder: str) -> DataFrame:
    lines = enrich.with_client(subscriber_lookup(spark, folder), client_lookup(spark, folder))
    return _per_session(spark, folder, lines, idClient=ZERO_UUID, contract="", email="", idPlan=0)


def lookup_physical(spark: SparkSession, folder: str) -> DataFrame:
    lines = enrich.with_named(subscriber_lookup(spark, folder), person_lookup(spark, folder), "person")
    return _per_session(spark, folder, lines, person_name="", person_phones="")


def lookup_company(spark: SparkSession, folder: str) -> DataFrame:
    lines = enrich.with_named(subscriber_lookup(spark, folder), company_lookup(spark, folder), "company")
    return _per_session(spark, folder, lines, company_name="", company_phones="")


def lookup_plan(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_plan(lookup_client(spark, folder), plan_lookup(spark, folder)).select(
        *SESSION_KEY, "idPlan", "planName", "planDescription")


def client_type(spark: SparkSession, folder: str) -> DataFrame:
    """Physical, Company or null per session, the person taking precedence."""
    return _per_session(spark, folder, client_profiles(spark, folder), clientType=None)


def client_name(spark: SparkSession, folder: str) -> DataFrame:
    """Company name, else person name, else null per session, the company taking precedence."""
    return _per_session(spark, folder, client_profiles(spark, folder), name=None)


def _client_phone_texts(spark: SparkSession, folder: str) -> DataFrame:
    person = person_lookup(spark, folder).select("userId", F.col("phones").alias("person_phones"))
    company = company_lookup(spark, folder).select("userId", F.col("phones").alias("company_phones"))
    both = person.join(company, "userId", "full")
    return both.select("userId", enrich.phone_text(F.col("person_phones"), F.col("company_phones")).alias("phones_text"))


def first_non_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Per client id: the person's phone text unless null or empty, then the company's, else ''."""
    return _client_phone_texts(spark, folder)


def phones_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Per client id: the chosen phone text as an array of phone strings."""
    from flowmart.functions.text import phones_extract as extract
    return _client_phone_texts(spark, folder).select("userId", extract("phones_text").alias("phones"))


def array_trim_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct phone text of both client tables: its array of phones, quotes stripped."""
    from flowmart.functions.text import phones_extract as extract
    texts = (tables.persons(spark, folder).select(F.col("phones").alias("phones_text"))
             .unionByName(tables.companies(spark, folder).select(F.col("phones").alias("phones_text")))
             .distinct())
    return texts.select("phones_text", extract("phones_text").alias("phones"))
