"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int) or type(v).__name__.startswith("int"):
        return int(v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(canon(row[i]) for i in idx) for row in rel.fetchall())


def diff(a: Counter, b: Counter, n: int = 5):
    """Rows only in ``a`` and rows only in ``b`` (a few of each)."""
    return list((a - b).elements())[:n], list((b - a).elements())[:n]


def plan_text(spark, df, mode: str = "FORMATTED") -> str:
    """The physical plan of ``df`` as text, through SQL ``EXPLAIN``."""
    df.createOrReplaceTempView("_plan_probe")
    return spark.sql(f"EXPLAIN {mode} SELECT * FROM _plan_probe").first()[0]
