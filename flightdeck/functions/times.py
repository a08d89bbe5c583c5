"""Time and date parsing for the provider's texts.

The provider writes local clock readings with a ``+00:00`` suffix. Only text
of exactly that shape that names a real date and time is a time; anything
else (``TBD``, empty text, 2026-02-30, 25:61) is null. The parse reads the
offset too, so the instant does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+00:00$"
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Timestamp of a strict ``yyyy-MM-ddTHH:mm:ss+00:00`` text, else null."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), F.try_to_timestamp(c, F.lit(_TIME_FORMAT)))


def time_seconds(c: Column | str) -> Column:
    """Epoch seconds of a strict time text, else null (exact integer arithmetic)."""
    return F.unix_timestamp(parse_time(c))


def clock_hour(c: Column | str) -> Column:
    """Hour (0-23) of the clock reading of a strict time text, else null.

    Read from the validated text, so it is the same in every session zone.
    """
    c = _col(c)
    return F.when(parse_time(c).isNotNull(), F.substring(c, 12, 2).cast("int"))


def parse_date(c: Column | str) -> Column:
    """Date of a strict ``yyyy-MM-dd`` text naming a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def zone_offset_hours(c: Column | str) -> Column:
    """UTC offset in hours of a zone text, or null when it is unknown.

    ``Etc/GMT`` is 0; ``Etc/GMT-N`` is +N and ``Etc/GMT+N`` is -N (the
    IANA sign is inverted); a bare ``+N`` or ``-N`` is that many hours.
    """
    c = _col(c)
    etc = F.regexp_extract(c, r"^Etc/GMT([+-]\d{1,2})$", 1)
    bare = F.regexp_extract(c, r"^([+-]\d{1,2})$", 1)
    return (F.when(c == F.lit("Etc/GMT"), F.lit(0))
            .when(etc != "", -etc.cast("int"))
            .when(bare != "", bare.cast("int")))
