"""Dimension loads from export files, and periodic lookup refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowmart.plans import dimensions, loading
from flowmart.workspace import fresh_folder

U1 = "00000000-0000-4000-8000-000000000001"
EXPORTED = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def write_sources(spark, out: str, person_name: str) -> dimensions.DimensionSources:
    """Made-up exports of one client with one line, in each source's own format."""
    spark.createDataFrame([(U1.upper(), 7, "active")], "IdClient string, IdOnPSX long, Status string") \
        .write.option("header", "true").csv(f"{out}/subscribers.csv")
    spark.createDataFrame([(f" {U1} ", "C-1", "", "", 1)],
                          "Id string, Contract string, Documents string, Email string, IdPlan long") \
        .write.parquet(f"{out}/client.parquet")
    spark.createDataFrame([(U1, "C-1", "", "", 1, person_name, "", "", '["1"]')],
                          "Id string, Contract string, Documents string, Email string, IdPlan long, "
                          "Name string, Address string, Passport string, Phones string") \
        .write.parquet(f"{out}/physical.parquet")
    spark.createDataFrame([("x", "C-2", "", "", 1, "Org", "", "[]", "")],
                          "Id string, Contract string, Documents string, Email string, IdPlan long, "
                          "Name string, Address string, Phones string, Contact string") \
        .write.parquet(f"{out}/company.parquet")
    spark.createDataFrame([('[{"Id": 1, "Name": "Home", "Enabled": true}, {"Id": 0, "Name": null}]',)], "value string") \
        .coalesce(1).write.text(f"{out}/plan.json")
    spark.createDataFrame([("0", "66.1", "bits", "|", "%d-%m-%Y %H:%i:%s", "Etc/GMT-5")],
                          "Id string, PSX string, TransmitUnits string, Delimiter string, DateFormat string, TZ string") \
        .write.option("header", "true").csv(f"{out}/psxattrs.csv")
    return dimensions.DimensionSources(
        subscriber=f"{out}/subscribers.csv", client=f"{out}/client.parquet", physical=f"{out}/physical.parquet",
        company=f"{out}/company.parquet", plan=f"{out}/plan.json", psxattrs=f"{out}/psxattrs.csv")


def test_refresher_reloads_when_stale_and_the_mart_follows(spark):
    wh = loading.new_warehouse(spark, "test-refresh")
    # One made-up stored session state of line 7.
    states = spark.createDataFrame(
        [(0, 1, 7, dt.datetime(2025, 5, 1), None, 10, 1, 1, EXPORTED)],
        "idPSX int, idSession long, idSubscriber int, startSession timestamp, "
        "endSession struct<created_at:timestamp,sourceFile:string,startSession:timestamp,endSession:timestamp>, "
        "duration long, upTx long, downTx long, created_at timestamp")
    loading.seed_states(wh, states, batch_id=0)
    old = write_sources(spark, fresh_folder(spark, "test-dims-old"), "Old name")
    new = write_sources(spark, fresh_folder(spark, "test-dims-new"), "New name")
    clock = [0.0]
    refresher = dimensions.LookupRefresher(wh, old, max_age=300, clock=lambda: clock[0])
    assert refresher.maybe_refresh()
    assert dimensions.warehouse_mart(wh).first().name == "Old name"
    refresher.sources = new
    clock[0] = 299
    assert not refresher.maybe_refresh()
    assert dimensions.warehouse_mart(wh).first().name == "Old name"
    clock[0] = 360
    assert refresher.maybe_refresh()
    row = dimensions.warehouse_mart(wh).first()
    assert (row.name, row.clientType, row.planName, row.phones) == ("New name", "Physical", "Home", ["1"])
    assert dimensions.dimension(wh, "client").where(F.col("created_at").isNull()).count() == 0
