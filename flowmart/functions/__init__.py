"""Column expressions shared by every job.  All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from flowmart.functions.times import (
    convert_feed_zone, day_key, localize_day_first, parse_best_effort,
    parse_day_first, slot_from_name, time_rebase,
)
from flowmart.functions.text import (
    base_name, first_non_blank, normalize_uuid, phones_extract, trim_quotes,
)
from flowmart.functions.records import record_to_json

__all__ = [
    "base_name", "first_non_blank",
    "localize_day_first", "normalize_uuid",
    "phones_extract", "slot_from_name",
    "trim_quotes",
]
