"""Encoding typed records as topic messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmart.config import WAREHOUSE_ZONE

# Wire names of a message, in order, and the record columns they carry.
WIRE_FIELDS = (
    ("IdSession", "idSession"),
    ("IdPSX", "idPSX"),
    ("IdSubscriber", "idSubscriber"),
    ("StartSession", "startSession"),
    ("EndSession", "endSession"),
    ("Duration", "duration"),
    ("UpTx", "upTx"),
    ("DownTx", "downTx"),
    ("SourceFile", "sourceFile"),
)


def record_to_json(zone: str = WAREHOUSE_ZONE) -> Column:
    """JSON text of a typed record with wire names, offset times in ``zone`` and an explicit null end."""
    body = F.struct(*[F.col(col).alias(wire) for wire, col in WIRE_FIELDS])
    return F.to_json(body, {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
        "timeZone": zone,
        "ignoreNullFields": "false",
    })
