"""Session enrichment: subscriber, client, client type, name, phones and tariff.

The lookups chain (line -> client -> person/company -> plan) depends only on the
subscriber line, so the chain is resolved once per line on the dimension side
("profiles") and each session is joined once, after aggregation.  Defaults apply
before the next lookup: an unknown line gets the zero UUID, so no client, so
plan 0, whose texts it then shows.

Join strategies are left to Spark's size checks: a lookup side is broadcast only
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-checks the measured size at run time; otherwise the join
runs as a sort-merge join whose skewed partitions (one busy line) adaptive
execution splits.  No side is forced into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.config import ZERO_UUID
from flowmart.functions.text import first_non_blank, phones_extract

MART_COLUMNS = (
    "idPSX", "idSession", "idSubscriber", "startSession", "endSession",
    "duration", "upTx", "downTx", "idClient", "contract", "email", "clientType",
    "name", "phones", "idPlan", "planName", "planDescription",
)

def client_type(person_name: Column, company_name: Column) -> Column:
    """'Physical' if the person name is non-empty, else 'Company' if the company name is, else null."""
    return (
        F.when(F.coalesce(person_name, F.lit("")) != "", F.lit("Physical"))
        .when(F.coalesce(company_name, F.lit("")) != "", F.lit("Company"))
    )


def client_name(person_name: Column, company_name: Column) -> Column:
    """The company name if non-empty, else the person name if non-empty, else null."""
    return first_non_blank(company_name, person_name)


def phone_text(person_phones: Column, company_phones: Column) -> Column:
    """The person's phone text unless null or empty, then the company's, else ''."""
    return F.coalesce(first_non_blank(person_phones, company_phones), F.lit(""))


def with_client(df: DataFrame, client_lk: DataFrame, key: str = "idClient") -> DataFrame:
    """Attach ``contract``, ``email``, ``idPlan``; a miss gives '', '' and 0."""
    lk = client_lk.where(F.col("userId") != ZERO_UUID).select(
        F.col("userId").alias("_cid"), F.col("contract").alias("_contract"),
        F.col("email").alias("_email"), F.col("idPlan").alias("_idPlan"))
    return (
        df.join(lk, df[key] == lk["_cid"], "left")
        .withColumns({
            "contract": F.coalesce("_contract", F.lit("")),
            "email": F.coalesce("_email", F.lit("")),
            "idPlan": F.coalesce(F.col("_idPlan").cast("long"), F.lit(0).cast("long")),
        })
        .drop("_cid", "_contract", "_email", "_idPlan")
    )


def with_named(df: DataFrame, lk: DataFrame, prefix: str, key: str = "idClient") -> DataFrame:
    """Attach ``<prefix>_name`` and ``<prefix>_phones`` from a person or company lookup; a miss gives ''."""
    side = lk.where(F.col("userId") != ZERO_UUID).select(
        F.col("userId").alias("_uid"), F.col("name").alias("_n"), F.col("phones").alias("_p"))
    return (
        df.join(side, df[key] == side["_uid"], "left")
        .withColumns({
            f"{prefix}_name": F.coalesce("_n", F.lit("")),
            f"{prefix}_phones": F.coalesce("_p", F.lit("")),
        })
        .drop("_uid", "_n", "_p")
    )


def client_profiles(subscriber_lk: DataFrame, client_lk: DataFrame,
                    person_lk: DataFrame, company_lk: DataFrame) -> DataFrame:
    """Everything the mart shows about a subscriber line, one row per ``idOnPSX``."""
    lines = subscriber_lk.select("idOnPSX", "idClient")
    joined = with_named(with_named(with_client(lines, client_lk), person_lk, "person"), company_lk, "company")
    return joined.select(
        "idOnPSX", "idClient", "contract", "email",
        client_type(F.col("person_name"), F.col("company_name")).alias("clientType"),
        client_name(F.col("person_name"), F.col("company_name")).alias("name"),
        phones_extract(phone_text(F.col("person_phones"), F.col("company_phones"))).alias("phones"),
        "idPlan",
    )


def with_profile(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach each session's line profile; an unknown line gets the defaults."""
    p = profiles.withColumnRenamed("idOnPSX", "_line")
    return (
        sessions.join(p, sessions["idSubscriber"].cast("long") == p["_line"], "left")
        .withColumns({
            "idClient": F.coalesce("idClient", F.lit(ZERO_UUID)),
            "contract": F.coalesce("contract", F.lit("")),
            "email": F.coalesce("email", F.lit("")),
            "phones": F.coalesce("phones", F.array().cast("array<string>")),
            "idPlan": F.coalesce("idPlan", F.lit(0).cast("long")),
        })
        .drop("_line")
    )


def with_plan(df: DataFrame, plan_lk: DataFrame, key: str = "idPlan") -> DataFrame:
    """Attach ``planName`` and ``planDescription`` of the (already defaulted) plan id; a miss gives ''."""
    lk = plan_lk.select(F.col("id").cast("long").alias("_pid"),
                        F.col("name").alias("_pn"), F.col("description").alias("_pd"))
    return (
        df.join(lk, df[key] == lk["_pid"], "left")
        .withColumns({
            "planName": F.coalesce("_pn", F.lit("")),
            "planDescription": F.coalesce("_pd", F.lit("")),
        })
        .drop("_pid", "_pn", "_pd")
    )


def enrich_sessions(sessions: DataFrame, profiles: DataFrame, plan_lk: DataFrame) -> DataFrame:
    """The session mart: one enriched row per session, none added or lost."""
    return with_plan(with_profile(sessions, profiles), plan_lk).select(*MART_COLUMNS)
