"""Where jobs write: the folder the cluster shares for checkpoints.

Jobs that write layers, quarantine tables or stream checkpoints put them under
``spark.checkpoint.dir``, which on a cluster names storage every executor
sees.  Only a local session without that setting gets a scratch folder of its
own.  Every run writes into a fresh sub-folder, so nothing a job writes ever
replaces a folder it did not make itself.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/flowmart/{label}-{uuid.uuid4().hex[:12]}"


def load_clock() -> dt.datetime:
    """The time a load stamps on its rows, taken once on the driver so retried tasks agree."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
