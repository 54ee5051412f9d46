"""Setting up a warehouse: dictionaries, staging, records, states and the mart, all readable from SQL."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.plans import dimensions, loading
from flowmart.plans.warehouse import RECORD_TABLE, STAGING_TABLE, STATE_TABLE, Warehouse
from flowmart.sources import tables


def bootstrap(wh: Warehouse, staging: DataFrame, states: DataFrame | None = None,
              dims: dict[str, DataFrame] | None = None, reset: bool = False) -> DataFrame:
    """Fill the layers of ``wh`` and register their tables and the view ``dm.session_mart``.

    ``dims`` maps the names of ``dimensions.TABLES`` to their exports; the mart is
    published if they are given.  With ``reset`` every table starts empty; otherwise
    rows already there stay, and a repeated call replaces its own.  Returns the
    location and row count of each table, and of the mart.
    """
    if reset:
        wh.reset()
    if states is not None:
        loading.seed_states(wh, states, batch_id=-1)
    loading.append_staging(wh, staging, batch_id=0)
    loading.load_batch(wh, staging, batch_id=0)
    filled = [STAGING_TABLE, RECORD_TABLE, STATE_TABLE]
    for layer, table in filled:
        wh.register(layer, table)
    if dims:
        for name, df in dims.items():
            dimensions.load_dimension(wh, name, df)
            filled.append(("dict", dimensions.TABLES[name]))
        dimensions.build_lookups(wh)
        dimensions.publish_mart(wh)
        filled.append(("dm", "session_mart"))
    counts = [
        wh.spark.table(f"{layer}.{table}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer).alias("layer"), F.lit(table).alias("table"),
                F.lit(wh.current_version(layer, table)).alias("location"), "rows")
        for layer, table in filled
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """A new warehouse holding the tables of ``folder``, registered for SQL."""
    dims = {
        "subscriber": tables.subscribers(spark, folder), "client": tables.clients(spark, folder),
        "physical": tables.persons(spark, folder), "company": tables.companies(spark, folder),
        "plan": tables.plans(spark, folder),
        "psxattrs": tables.switch_attrs(spark, folder).withColumn("created_at", F.lit(None).cast("timestamp")),
    }
    return bootstrap(loading.new_warehouse(spark, "bootstrap"), tables.staging(spark, folder),
                     tables.session_states(spark, folder), dims)
