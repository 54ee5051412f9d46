"""Time parsing, zone handling and day keys.

Every function here gives the same result whatever ``spark.sql.session.timeZone``
is: zones are always named explicitly, either appended to the text before it is
parsed or passed to a zone-aware built-in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmart.config import WAREHOUSE_ZONE

# Layouts accepted for staged time text, each guarded by a regular expression so
# that only text of exactly that shape reaches its parser.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
ISO_ZONELESS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
DAY_FIRST_DASH = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$"
DAY_FIRST_DOT = r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$"
EPOCH_SECONDS = r"^\d{9,10}$"

DAY_FIRST_FORMAT = "dd-MM-yyyy HH:mm:ss"
SLOT_NAME = r"^psx_.{4}_(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.[^./]+$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_zone(text: Column, zone) -> Column:
    """Append a region zone id (a name or a column of names) so the parser reads
    the wall time in that zone."""
    if isinstance(zone, Column):
        return F.concat(text, F.lit(" "), zone)
    return F.concat(text, F.lit(" " + zone))


def parse_best_effort(c, zone: str = WAREHOUSE_ZONE) -> Column:
    """Parse staged time text to a whole-second instant, or null when invalid.

    Accepted: ISO-8601 with ``Z`` or ``+hh:mm`` offset; zoneless ISO-8601,
    ``dd-MM-yyyy HH:mm:ss`` and ``dd.MM.yyyy HH:mm:ss`` read in ``zone``; 9- or
    10-digit epoch seconds.  Impossible dates (31 February) give null.  Fractions
    are cut, not rounded.
    """
    c = _col(c)
    parsed = (
        F.when(c.rlike(ISO_WITH_OFFSET), c.try_cast("timestamp"))
        .when(c.rlike(ISO_ZONELESS), _in_zone(c, zone).try_cast("timestamp"))
        .when(c.rlike(DAY_FIRST_DASH),
              F.try_to_timestamp(_in_zone(c, zone), F.lit("dd-MM-yyyy HH:mm:ss VV")))
        .when(c.rlike(DAY_FIRST_DOT),
              F.try_to_timestamp(_in_zone(c, zone), F.lit("dd.MM.yyyy HH:mm:ss VV")))
        .when(c.rlike(EPOCH_SECONDS), F.timestamp_seconds(c.cast("long")))
    )
    return F.date_trunc("second", parsed)


def parse_day_first(c) -> Column:
    """Parse a ``dd-MM-yyyy HH:mm:ss`` log time to a zoneless wall time.

    Empty, malformed or impossible text gives null.
    """
    c = _col(c)
    valid = c.rlike(DAY_FIRST_DASH) & F.try_to_timestamp(c, F.lit(DAY_FIRST_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(DAY_FIRST_FORMAT)))


def localize_day_first(c, zone=WAREHOUSE_ZONE) -> Column:
    """Parse a ``dd-MM-yyyy HH:mm:ss`` log time as wall time in ``zone`` (a zone name,
    or a column of names for per-row zones), giving an instant."""
    c = _col(c)
    return F.when(
        c.rlike(DAY_FIRST_DASH),
        F.try_to_timestamp(_in_zone(c, zone), F.lit(DAY_FIRST_FORMAT + " VV")),
    )


def convert_feed_zone(wall, from_zone, to_zone: str = WAREHOUSE_ZONE) -> Column:
    """Convert a zoneless wall time read in ``from_zone`` (a column or a name) to ``to_zone``."""
    src = from_zone if isinstance(from_zone, Column) else F.lit(from_zone)
    return F.convert_timezone(src, F.lit(to_zone), _col(wall))


def slot_from_name(name, zone: str = WAREHOUSE_ZONE) -> Column:
    """The 10-minute slot of a log file, from its base name ``psx_<feed>_<time>.<ext>``.

    The time is wall time in ``zone``; a name of another shape gives null.
    """
    text = F.regexp_extract(_col(name), SLOT_NAME, 1)
    return F.when(text != "", F.try_to_timestamp(_in_zone(text, zone), F.lit("yyyy-MM-dd HH:mm:ss VV")))


def day_key(ts, zone: str = WAREHOUSE_ZONE) -> Column:
    """The ``yyyyMMdd`` integer of an instant's calendar day in ``zone``.

    ``from_utc_timestamp`` moves the instant by the zone's offset; the whole days
    since the epoch of the shifted value are the local date.
    """
    local_micros = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return day_key_of_date(F.date_from_unix_date(F.floor(local_micros / _MICROS_PER_DAY).cast("int")))


def day_key_of_date(day) -> Column:
    """The ``yyyyMMdd`` integer of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def day_start(ts, zone: str = WAREHOUSE_ZONE) -> Column:
    """The instant at which an instant's calendar day begins in ``zone``."""
    local_micros = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return F.to_utc_timestamp(F.timestamp_micros(local_micros - F.pmod(local_micros, F.lit(_MICROS_PER_DAY))), zone)


def time_rebase(ts, shift_seconds: int) -> Column:
    """Shift an instant by a fixed number of seconds; null stays null."""
    return _col(ts) + F.make_dt_interval(secs=F.lit(shift_seconds))
