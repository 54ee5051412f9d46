"""The layered warehouse on Parquet folders.

Layers and tables (``<root>/<layer>/<table>``):

* ``dict``  - the six dimensions, fully replaced on each load, plus their lookups
* ``stg``   - raw staged records, append only, partitioned by ingestion day
* ``ods``   - typed records, partitioned by start day and switch, sorted by record key
* ``dds``   - mergeable session states, partitioned by ingestion day and switch; kept forever
* ``quarantine`` - rejected records with the reason, per source

An append goes to ``batch_id=<n>`` inside the table's current version, ``n`` being
derived from the batch's writer and number.  Each attempt writes a hidden folder of
its own and renames it into place, which only the first one achieves: a batch
counts once, however often it is tried, and writers never wait for each other.
This needs a file system that renames a folder in one step, such as HDFS.

Rewrites (compaction, expiry) read the current version and write a new one,
then switch the table's version: nothing is overwritten while it is read, and
emptied partitions simply do not exist in the new version.  Switches are entries
of an append-only log, so a job lost in the middle of one leaves the previous
version current.  Old versions are left for an operator's cleanup.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowmart import schemas
from flowmart.plans.commit_log import CommitLog

FIRST_VERSION = "v-0"
LAYERS = ("dict", "stg", "ods", "dds", "dm", "quarantine")

# Table of each layer as the mart and the incremental jobs use them.
STAGING_TABLE = ("stg", "tc_netflow")
RECORD_TABLE = ("ods", "tc_netflow")
STATE_TABLE = ("dds", "tc_netflow_agg")

#: Partition columns of the fact layers.
PARTITIONS = {
    STAGING_TABLE: ("batch_id", "ingest_day"),
    RECORD_TABLE: ("batch_id", "start_day", "idPSX"),
    STATE_TABLE: ("batch_id", "ingest_day", "idPSX"),
}


def _with(schema: T.StructType, day: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()), T.StructField(day, T.IntegerType())])


# A stored state is that of one record, or sums up several and has no source file.
STORED_STATE = T.StructType(schemas.STATE.fields + [
    T.StructField("sourceFile", T.StringType()), T.StructField("expired", T.BooleanType())])


# Fixed schemas of the layer tables, partition columns included, so reads infer nothing.
LAYER_SCHEMAS = {
    STAGING_TABLE: _with(schemas.STAGING, "ingest_day"),
    RECORD_TABLE: _with(schemas.RECORD, "start_day"),
    STATE_TABLE: _with(STORED_STATE, "ingest_day"),
    ("dict", "tc_subscriber_tb"): schemas.SUBSCRIBER,
    ("dict", "tc_client_tb"): schemas.CLIENT,
    ("dict", "tc_physical_tb"): schemas.PHYSICAL,
    ("dict", "tc_company_tb"): schemas.COMPANY,
    ("dict", "tc_plan_tb"): schemas.PLAN,
    ("dict", "tc_psxattrs_tb"): schemas.SWITCH_ATTRS,
    ("dict", "subscriber_lookup"): T.StructType([
        T.StructField("idOnPSX", T.LongType()), T.StructField("idClient", T.StringType()),
        T.StructField("status", T.StringType())]),
    ("dict", "client_lookup"): T.StructType([
        T.StructField("userId", T.StringType()), T.StructField("contract", T.StringType()),
        T.StructField("email", T.StringType()), T.StructField("idPlan", T.LongType())]),
    ("dict", "person_lookup"): T.StructType([
        T.StructField("userId", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("phones", T.StringType())]),
    ("dict", "company_lookup"): T.StructType([
        T.StructField("userId", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("phones", T.StringType())]),
    ("dict", "plan_lookup"): T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()), T.StructField("enabled", T.BooleanType()),
        T.StructField("attrs", T.StringType())]),
}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at ``root``; ``spark`` reads and writes it."""

    spark: SparkSession
    root: str

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def _versions(self, layer: str, table: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.table_dir(layer, table)}/_versions")

    def current_version(self, layer: str, table: str) -> str:
        """Folder of the table's current version; it may not exist before the first write.

        Read anew each time, so a reader follows the switches of other processes.
        """
        versions = self._versions(layer, table).entries()
        return f"{self.table_dir(layer, table)}/{versions[-1][1] if versions else FIRST_VERSION}"

    def _switch(self, layer: str, table: str, version: str) -> None:
        self._versions(layer, table).add(version.rsplit("/", 1)[1])

    def _files(self, path: str):
        """The Hadoop path and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @staticmethod
    def batch_number(writer: str, batch_id: int) -> int:
        """The batch's number in the whole warehouse; a retried batch has the same one.

        Writers count their own batches (each stream checkpoint from 0), so their
        ids alone would take one writer's batch for another's.
        """
        return int(hashlib.sha256(f"{writer}\n{batch_id}".encode()).hexdigest()[:15], 16) + 1

    def new_version(self, layer: str, table: str) -> str:
        return f"{self.table_dir(layer, table)}/v-{uuid.uuid4().hex[:12]}"

    def reset(self) -> None:
        """Start every table anew with an empty version; the rows so far stay in their old versions."""
        pattern, files = self._files(f"{self.root.rstrip('/')}/*/*/v-*")
        for folder in {version.getPath().getParent().toString(): version.getPath().getParent() for version in files.globStatus(pattern)}.values():
            layer, table = folder.getParent().getName(), folder.getName()
            self._switch(layer, table, self.new_version(layer, table))

    def read(self, layer: str, table: str) -> DataFrame | None:
        """The table's current rows, or None when it has never been written."""
        version = self.current_version(layer, table)
        reader = self.spark.read.option("basePath", version)
        schema = LAYER_SCHEMAS.get((layer, table))
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.parquet(version)
        except AnalysisException as err:  # a version without a batch yet has no folder or no file
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def replace(self, layer: str, table: str, df: DataFrame, partition_by=(), sort_by=()) -> str:
        """Write ``df`` as a new version of the table and switch to it."""
        version = self.new_version(layer, table)
        clustered_write(df, version, partition_by, sort_by, mode="overwrite")
        self._switch(layer, table, version)
        self.register(layer, table)
        return version

    def append_batch(self, layer: str, table: str, df: DataFrame, batch_id: int,
                     partition_by=(), sort_by=(), gathered: bool = False) -> None:
        """Write one batch's rows, unless an attempt at the same batch has done so."""
        version = self.current_version(layer, table)
        batch, files = self._files(f"{version}/batch_id={batch_id}")
        if files.exists(batch):
            return
        # Should another attempt finish in between, the rename puts this one inside its folder, where the name hides it.
        attempt = f"{version}/_attempts/_{uuid.uuid4().hex}"
        clustered_write(df, attempt, partition_by, sort_by, mode="errorifexists", gathered=gathered)
        if not files.exists(batch) and not files.rename(self._files(attempt)[0], batch) and not files.exists(batch):
            raise OSError(f"could not move {attempt} to {batch}")

    def register(self, layer: str, table: str) -> None:
        """Expose the table to SQL as the view ``<layer>.<table>``; later appends show in it by themselves."""
        rows, version = self.read(layer, table), self.current_version(layer, table)
        if rows is None:
            return
        partitions, columns = PARTITIONS.get((layer, table)), "*"
        if partitions:
            # SQL takes the columns from the files, so a layer without rows needs a file too, and batch
            # numbers the type that later ones will have.
            pattern, files = self._files(f"{version}/*=*/*=*")
            if not files.globStatus(pattern):
                rows.drop(*partitions).write.mode("append").parquet("/".join([version, *(f"{c}=0" for c in partitions)]))
            columns = "* EXCEPT (batch_id), CAST(batch_id AS BIGINT) AS batch_id"
        self.publish(layer, table, f"SELECT {columns} FROM parquet.`{version}`")

    def published(self, layer: str, view: str) -> bool:
        """Whether ``<layer>.<view>`` exists and reads this warehouse, not another one."""
        name = f"{layer}.{view}"
        return self.spark.catalog.tableExists(name) and f"`{self.root.rstrip('/')}/" in self.spark.sql(f"SHOW CREATE TABLE {name}").first()[0]

    def publish(self, layer: str, view: str, query: str) -> None:
        """Make ``<layer>.<view>`` show ``query``; readers see either the old or the new one."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}/_catalog'")
        name = f"{layer}.{view}"
        self.spark.sql(f"ALTER VIEW {name} AS {query}" if self.spark.catalog.tableExists(name) else f"CREATE VIEW {name} AS {query}")


def clustered_write(df: DataFrame, path: str, partition_by=(), sort_by=(), mode: str = "overwrite",
                    gathered: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_by`` with each file sorted by ``sort_by``.

    Rows are rebalanced on the partition columns (the ``rebalance`` hint): adaptive
    execution clusters each partition value into few tasks, splits a hot one (a
    busy day or switch) over several tasks and merges small ones, without the
    extra sampling pass a range partitioning would run over the whole input.
    Each task then writes one sorted file per partition value it holds.  Rows that are
    ``gathered`` already, few partition values to a task, stay where they are.
    """
    out = df.hint("rebalance", *partition_by) if partition_by and not gathered else df
    keys = [*partition_by, *sort_by]
    if keys:
        out = out.sortWithinPartitions(*keys)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
