"""Event-time parsing and zone-aware calendar fields.

Every function here returns a Column built from Spark built-ins, so it stays
inside whole-stage codegen.  Results do not depend on the session time zone:
text without an offset is read as UTC, and wall-clock fields are derived with
an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: ISO-8601 date and time, optional 1-6 digit
# fraction, optional zone (Z or +HH:mm / -HH:mm).  No surrounding spaces.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# Batch labels name landed files by Seoul wall-clock time.
BATCH_LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"
DATE_FORMAT = "yyyy-MM-dd"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
_UTC_NAMES = ("UTC", "Z", "Etc/UTC")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Event-time text -> TIMESTAMP instant; anything not strictly ISO-8601 gives NULL.

    Text without a zone is taken as UTC.  Impossible dates, junk, empty text
    and padded text give NULL instead of failing the job.
    """
    t = _col(text)
    # Once the pattern matched, a zone is present exactly when the text ends
    # in Z or its sixth character from the end is the offset sign.
    has_zone = t.endswith("Z") | t.substr(-6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def wall_time(ts: Column | str, tz: str = "UTC") -> Column:
    """Instant -> TIMESTAMP_NTZ wall-clock time in zone ``tz`` (for display and calendar truncation)."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), _col(ts).cast("timestamp_ntz"))


def _local_micros(ts: Column | str, tz: str) -> Column:
    """Epoch microseconds of the wall-clock time in ``tz`` read as if it were UTC.

    ``from_utc_timestamp`` maps the instant to its wall time with the zone's
    rules, so nothing here depends on the session time zone.
    """
    if tz in _UTC_NAMES:
        return F.unix_micros(_col(ts))
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def event_hour(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour of day (0-23) of an instant in zone ``tz``, by epoch arithmetic on its wall time."""
    return F.pmod(F.floor(_local_micros(ts, tz) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date (DATE) of an instant in zone ``tz``."""
    return F.date_from_unix_date(F.floor(_local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def batch_label(ts: Column | str, tz: str = "Asia/Seoul") -> Column:
    """Instant -> batch label ``yyyy-MM-dd_HH-mm-ss`` in zone ``tz`` (seconds truncated)."""
    seconds = F.pmod(F.floor(_local_micros(ts, tz) / F.lit(1_000_000)), F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(local_date(ts, tz).cast("string"), F.lit("_"),
                    two(F.floor(seconds / 3600)), F.lit("-"), two(F.floor(F.pmod(seconds, 3600) / 60)), F.lit("-"),
                    two(F.pmod(seconds, 60)))


def snapshot_date(ts: Column | str, tz: str = "Asia/Seoul") -> Column:
    """Instant -> calendar date ``yyyy-MM-dd`` in zone ``tz``."""
    return local_date(ts, tz).cast("string")


def week_start(ts: Column | str, tz: str = "UTC") -> Column:
    """Monday of the calendar week (DATE) of an instant in zone ``tz``."""
    day = local_date(ts, tz)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, 7))


def label_instant(label: Column | str, tz: str = "Asia/Seoul") -> Column:
    """Batch label (wall-clock time in ``tz``) -> TIMESTAMP instant; malformed labels give NULL."""
    as_utc = F.try_to_timestamp(F.concat(_col(label), F.lit("Z")), F.lit(BATCH_LABEL_FORMAT + "X"))
    return F.to_utc_timestamp(as_utc, tz)


def hour_start(ts: Column | str) -> Column:
    """Instant truncated to the whole UTC hour, by epoch arithmetic."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def label_date(label: Column | str) -> Column:
    """Landing date of a batch label: its first ten characters."""
    return F.substring(_col(label), 1, 10)
