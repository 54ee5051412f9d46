"""Text helpers: identifiers, file names, first non-blank value, phone arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_uuid(c) -> Column:
    """Canonical UUID text: trimmed and lower case, so CSV and Parquet exports join."""
    return F.lower(F.trim(_col(c)))


def base_name(path) -> Column:
    """The part of a path after its last ``/``, exactly as written."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def first_non_blank(*cols) -> Column:
    """The first argument that is neither null nor empty text, else null."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def trim_quotes(arr) -> Column:
    """Strip leading and trailing double quotes from every element of a string array."""
    return F.transform(_col(arr), lambda x: F.btrim(x, F.lit('"')))


def _json_elements(inside: Column) -> Column:
    """Elements of a valid JSON array, given without its brackets, as they are written; nested ones of any depth stay whole."""
    parts = F.regexp_extract_all(inside, F.lit(r'("(?:[^"\\]|\\.)*+"|[\[\]{},]|[^"\[\]{},]++)'), F.lit(1))
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("open"), F.array().cast("array<string>").alias("done"))
    stripped = lambda text: F.regexp_replace(text, r"^\s+|\s+$", "")

    def step(so_far: Column, part: Column) -> Column:
        ends = (part == ",") & (so_far["depth"] == 0)
        deeper = F.when(part.isin("[", "{"), 1).when(part.isin("]", "}"), -1).otherwise(0)
        return F.struct(
            (so_far["depth"] + deeper).alias("depth"),
            F.when(ends, "").otherwise(F.concat(so_far["open"], part)).alias("open"),
            F.when(ends, F.concat(so_far["done"], F.array(stripped(so_far["open"])))).otherwise(so_far["done"]).alias("done"))

    def finish(all_read: Column) -> Column:
        last = stripped(all_read["open"])
        return F.when(last == "", all_read["done"]).otherwise(F.concat(all_read["done"], F.array(last)))

    return F.aggregate(parts, start, step, finish)


def phones_extract(text) -> Column:
    """Elements of a JSON array text as they are written, without the quotes around them.

    Escapes, number formats and ``null`` stay as in the text.  Any text that is not
    exactly one JSON array with double-quoted strings gives ``[]``.
    """
    text = F.trim(_col(text))
    # Inside another array, text after the first array no longer passes unseen.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<array<string>>", {"allowSingleQuotes": "false"})
    valid = text.startswith("[") & (F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull()
    elements = _json_elements(F.substring(text, F.lit(2), F.length(text) - 2))
    return F.when(valid, trim_quotes(elements)).otherwise(F.array().cast("array<string>"))
