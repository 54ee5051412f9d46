"""Places of rows in one order over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.workspace import shared_folder


def placed(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` (1, 2, 3...) by ``order``; keep them narrow, as they are written out twice.

    Rows are dealt to tasks by ranges of the order and numbered within each range;
    the sizes of the ranges before it, one number per task, give where it starts.
    The rows are written out before the order is sampled, which would compute them
    twice, and the ranges before they are used, since a repeated sample could cut them anew.
    """
    shared_folder(rows.sparkSession)
    ranges = rows.checkpoint().repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count("*").alias("held")).select("range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "range").withColumn("place", F.col("start") + within).drop("range", "start")
