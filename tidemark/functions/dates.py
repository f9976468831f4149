"""Date and time expressions.

All helpers build JVM-side column expressions. Wall times are ``TIMESTAMP_NTZ`` and are
derived without the session zone where possible, so results do not depend on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


@dataclass(frozen=True)
class DateLayout:
    """One accepted text layout: a whole-text pattern with named parts.

    ``order`` names the captured groups in the order they appear, from
    ``month``, ``day``, ``year``, ``hour``, ``minute``, ``second``.
    """

    name: str
    pattern: str
    order: tuple[str, ...]


_D12 = r"([0-9]{1,2})"
_D2 = r"([0-5][0-9])"
_Y4 = r"([0-9]{4})"

# The five business-date layouts of the trade files, in the order they are tried:
# M/d/yyyy H:mm, M/d/yyyy, d/M/yyyy H:mm:ss, d-M-yyyy, d-M-yyyy H:mm:ss.
TRADE_DATE_LAYOUTS: tuple[DateLayout, ...] = (
    DateLayout("M/d/yyyy H:mm", rf"^{_D12}/{_D12}/{_Y4} {_D12}:{_D2}\z", ("month", "day", "year", "hour", "minute")),
    DateLayout("M/d/yyyy", rf"^{_D12}/{_D12}/{_Y4}\z", ("month", "day", "year")),
    DateLayout("d/M/yyyy H:mm:ss", rf"^{_D12}/{_D12}/{_Y4} {_D12}:{_D2}:{_D2}\z", ("day", "month", "year", "hour", "minute", "second")),
    DateLayout("d-M-yyyy", rf"^{_D12}-{_D12}-{_Y4}\z", ("day", "month", "year")),
    DateLayout("d-M-yyyy H:mm:ss", rf"^{_D12}-{_D12}-{_Y4} {_D12}:{_D2}:{_D2}\z", ("day", "month", "year", "hour", "minute", "second")),
)


def parse_layout(text: Column, layout: DateLayout) -> Column:
    """Wall time of ``text`` under one layout; null unless the whole text fits and the date exists."""
    parts = {name: F.regexp_extract(text, layout.pattern, i + 1).cast("int") for i, name in enumerate(layout.order)}
    zero = F.lit(0)
    value = F.try_make_timestamp_ntz(
        parts["year"],
        parts["month"],
        parts["day"],
        parts.get("hour", zero),
        parts.get("minute", zero),
        parts.get("second", zero).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(layout.pattern), value)


def parse_mixed_dates(text: Column, layouts: Sequence[DateLayout] = TRADE_DATE_LAYOUTS) -> Column:
    """First layout that fits the whole text wins; null when none fits (no trimming)."""
    return F.coalesce(*[parse_layout(text, layout) for layout in layouts])


def matched_layout(text: Column, layouts: Sequence[DateLayout] = TRADE_DATE_LAYOUTS) -> Column:
    """1-based number of the first layout that parses ``text``, or 0 when none does."""
    expr = F.lit(0)
    for number in range(len(layouts), 0, -1):
        expr = F.when(parse_layout(text, layouts[number - 1]).isNotNull(), F.lit(number)).otherwise(expr)
    return expr


def wall_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a wall time (``TIMESTAMP_NTZ``) as text."""
    return F.date_format(ts, pattern)


def parse_wall_time(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a wall time; null when it does not fit."""
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"
    parts = [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, 7)]
    value = F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4], parts[5].cast("decimal(16,6)"))
    return F.when(text.rlike(pattern), value)


def parse_iso_date(text: Column) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; null when it does not fit or the day does not exist."""
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    ts = F.try_make_timestamp_ntz(
        F.regexp_extract(text, pattern, 1).cast("int"),
        F.regexp_extract(text, pattern, 2).cast("int"),
        F.regexp_extract(text, pattern, 3).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(pattern), F.to_date(ts))


def epoch_seconds_to_wall(seconds: Column) -> Column:
    """UTC wall time (``TIMESTAMP_NTZ``) of epoch seconds, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def _in_calendar(millis: Column) -> Column:
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), millis)


def epoch_millis_to_wall(millis: Column) -> Column:
    """UTC wall time (``TIMESTAMP_NTZ``) of epoch milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_add("MILLISECOND", _in_calendar(millis), _epoch_ntz())


def epoch_seconds_to_instant(seconds: Column) -> Column:
    """Instant (``TIMESTAMP``) of epoch seconds."""
    return F.timestamp_seconds(seconds)


def epoch_millis_to_instant(millis: Column) -> Column:
    """Instant (``TIMESTAMP``) of epoch milliseconds; null outside the years 1 to 9999."""
    return F.timestamp_millis(_in_calendar(millis))


def zone_labels(zone: str, first_year: int = 1990, last_year: int = 2060) -> dict[int, str]:
    """Map of UTC offset in seconds to the zone's abbreviation, e.g. -18000 -> 'EST'.

    Built from the system's zone database by sampling every day in the years given; a
    zone that reused one offset under two names keeps the later name.
    """
    tz = ZoneInfo(zone)
    labels: dict[int, str] = {}
    day = dt.datetime(first_year, 1, 1, 12, tzinfo=dt.timezone.utc)
    end = dt.datetime(last_year, 12, 31, tzinfo=dt.timezone.utc)
    while day <= end:
        local = day.astimezone(tz)
        labels[int(local.utcoffset().total_seconds())] = local.tzname()
        day += dt.timedelta(days=1)
    return labels


def zoned_wall_text(utc_wall: Column, zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall time in ``zone`` of a UTC wall time, rendered and followed by the zone's abbreviation."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    offset = F.timestamp_diff("SECOND", utc_wall, local)
    labels = zone_labels(zone)
    mapping = F.create_map(*[item for off, name in sorted(labels.items()) for item in (F.lit(off), F.lit(name))])
    return F.concat(F.date_format(local, pattern), F.lit(" "), F.element_at(mapping, offset.cast("int")))


def lookback_bounds(to_instant: Column, days_back: int = 7) -> tuple[Column, Column]:
    """``(from_epoch, to_epoch)`` in whole epoch seconds for a lookback ending at ``to_instant``."""
    to_epoch = F.unix_seconds(to_instant)
    return to_epoch - F.lit(days_back * 86400), to_epoch
