"""Cron schedules as Column expressions.

A schedule is five fields (minute, hour, day of month, month, weekday) of lists,
ranges and steps, with names for months and weekdays, or one of the shorthands
in ``SHORTHANDS``.  Its times repeat by day: the same minutes on each matching day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapgate.functions.text import strip_ws

SHORTHANDS = {
    "@hourly": "0 * * * *",
    "@daily": "0 0 * * *",
    "@weekly": "0 0 * * 0",
    "@monthly": "0 0 1 * *",
    "@yearly": "0 0 1 1 *",
}
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")
# First value, last value of an open range, greatest value (Sunday is 0 and 7).
MINUTE, HOUR, MONTH_DAY, MONTH, WEEKDAY = (0, 59, 59), (0, 23, 23), (1, 31, 31), (1, 12, 12), (0, 6, 7)
ITEM = r"^(?:\*|(\d{1,2})(?:-(\d{1,2}))?)(?:/(\d{1,4}))?$"
EPOCH_WEEKDAY = 4  # day 0 of the epoch was a Thursday


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value stated and computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _values(field: Column, bounds: tuple[int, int, int]) -> Column:
    """The field's values; null if any item of the list is not valid."""
    first, last, greatest = bounds

    def item_values(item: Column) -> Column:
        written = F.struct(*[F.regexp_extract(item, ITEM, i).try_cast("int").alias(name) for i, name in ((1, "start"), (2, "stop"), (3, "step"))])
        return F.when(item.rlike(ITEM), _bound(_bound(written, with_defaults), values_of))

    def with_defaults(w: Column) -> Column:
        stop = F.coalesce(w["stop"], F.when(w["start"].isNull() | w["step"].isNotNull(), last).otherwise(w["start"]))
        return F.struct(F.coalesce(w["start"], F.lit(first)).alias("start"), stop.alias("stop"), F.coalesce(w["step"], F.lit(1)).alias("step"))

    def values_of(w: Column) -> Column:
        valid = (w["start"] >= first) & (w["start"] <= w["stop"]) & (w["stop"] <= greatest) & (w["step"] > 0)
        return F.when(valid, F.sequence(w["start"], w["stop"], w["step"]))

    return F.flatten(F.transform(F.split(field, ","), item_values))


def _numbered(field: Column, names: tuple[str, ...], first: int) -> Column:
    for number, name in enumerate(names, first):
        field = F.replace(field, F.lit(name), F.lit(str(number)))
    return field


def parse_schedule(text: Column) -> Column:
    """A struct: ``minutes`` (of the day, ascending), ``month_days``, ``months``,
    ``weekdays`` and ``either_day``.  Null for anything that is no schedule."""
    written = F.create_map(*[F.lit(part) for pair in SHORTHANDS.items() for part in pair])
    plain = _bound(strip_ws(text), lambda t: F.coalesce(F.try_element_at(written, t), F.lower(t)))
    return _bound(F.split(plain, r"\s+"), lambda fields: F.when(F.size(fields) == 5, _bound(_parsed(fields), _complete)))


def _parsed(fields: Column) -> Column:
    minutes, hours = _values(fields[0], MINUTE), _values(fields[1], HOUR)
    return F.struct(
        F.array_sort(F.array_distinct(F.flatten(F.transform(hours, lambda h: F.transform(minutes, lambda m: h * 60 + m))))).alias("minutes"),
        _values(fields[2], MONTH_DAY).alias("month_days"),
        _values(_numbered(fields[3], MONTHS, 1), MONTH).alias("months"),
        F.transform(_values(_numbered(fields[4], WEEKDAYS, 0), WEEKDAY), lambda d: d % 7).alias("weekdays"),
        # With both days given, either is enough.
        ((fields[2] != "*") & (fields[4] != "*")).alias("either_day"),
    )


def _complete(schedule: Column) -> Column:
    missing = F.lit(False)
    for part in ("minutes", "month_days", "months", "weekdays"):
        missing = missing | schedule[part].isNull()
    return F.when(~missing, schedule)


def runs_on(schedule: Column, day: Column) -> Column:
    """Whether a parsed schedule has times on ``day`` (days since 1970-01-01)."""
    date = F.date_from_unix_date(day)
    month_day = F.array_contains(schedule["month_days"], F.dayofmonth(date))
    weekday = F.array_contains(schedule["weekdays"], F.pmod(day + EPOCH_WEEKDAY, F.lit(7)))
    return F.array_contains(schedule["months"], F.month(date)) & F.when(schedule["either_day"], month_day | weekday).otherwise(month_day & weekday)
