"""Date ranges and strict parsing of manually entered dates and months."""

from __future__ import annotations

import calendar
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z because $ would also accept a trailing newline. Year 0 is not a valid date.
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. Empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, days: int) -> DateRange:
        return cls(last - timedelta(days - 1), last)

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def shifted(self, days: int) -> DateRange:
        return DateRange(self.first + timedelta(days), self.last + timedelta(days))

    def with_lead_in(self, days: int) -> DateRange:
        """Return the range extended backwards by the given number of days."""
        return DateRange(self.first - timedelta(days), self.last)

    def holds(self, day: Column | str) -> Column:
        """Check whether a date is in the range. Supports predicate pushdown."""
        return (F.col(day) if isinstance(day, str) else day).between(
            self.first, self.last
        )

    def offset_of(self, day: Column | str) -> Column:
        """Return a date's zero-based offset from the start of the range."""
        return F.datediff(day, F.lit(self.first))

    def day_at(self, offset: Column | str) -> Column:
        return F.date_add(F.lit(self.first), offset)

    def as_array(self) -> Column:
        if not self:
            return F.array().cast("array<date>")
        return F.sequence(F.lit(self.first), F.lit(self.last))


def add_months(day: date, months: int) -> date:
    """Add calendar months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def midnight_after(day: date) -> datetime:
    return datetime.combine(day + timedelta(1), time.min)


def date_literal(day: date | None) -> Column:
    """Build a literal for a date read from the data. Plain ``lit`` fails on years before 1000."""
    return F.lit(day and day.isoformat()).cast("date")


def timestamp_ntz_literal(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(moment and moment.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a wall-clock timestamp to the hour. ``date_trunc`` would shift hours in DST gaps."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def explode_date_range(
    start: Column | str, end: Column | str, step_days: int = 1
) -> Column:
    """Generate one row per date in an inclusive range. Requires ``start <= end``."""
    return F.explode(F.sequence(start, end, F.make_dt_interval(F.lit(step_days))))


def week_end_date(day: Column | str, anchor: date) -> Column:
    """Return the first date on or after ``day`` with the same weekday as ``anchor``."""
    return F.date_add(day, F.pmod(F.datediff(F.lit(anchor), day), F.lit(7)))


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def months_since(day: Column | str, origin: date) -> Column:
    """Count calendar months from ``origin`` to ``day``, ignoring the day of the month."""
    return (F.year(day) - origin.year) * 12 + F.month(day) - origin.month


def parse_day_first(text: Column) -> Column:
    """Parse a strict day/month/year string. Return null for other formats and invalid dates."""
    year_first = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST_PATTERN), year_first.try_cast("date"))


def valid_month_or_null(text: Column) -> Column:
    """Return the text if it matches ``yyyy-MM`` exactly, otherwise null."""
    return F.when(text.rlike(_MONTH_PATTERN), text)


def month_of_text(text: Column) -> Column:
    """Normalise ``yyyy-MM``, ``yyyy-MM-dd`` or day/month/year to ``yyyy-MM``; null if invalid."""
    day = F.when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("date")).otherwise(
        parse_day_first(text)
    )
    return F.coalesce(valid_month_or_null(text), month_label(day))
