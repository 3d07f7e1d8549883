"""Run dates and business rules shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from tillwatch.functions.dates import DateRange, month_end


@dataclass(frozen=True)
class Settings:
    """Date ranges and merchant classification thresholds. Jobs never read the system clock.

    Attributes:
        run_date: Last day of the activity window.
        history_start: First day for which sales were recorded.
        lookback_days: Days before the run date to include, so 7 gives an 8-day window.
        max_low_sales: A day with at most this many orders is low; any other day is good.
        min_low_days: A merchant with at least this many low days in the window is inactive.
        max_few_products: A merchant needs more products than this to count as stocked.
        corrected: Use the corrected counting rules instead of the classic ones. The differences are
            described in ``tillwatch.plans.reports.cohorts``.
    """

    run_date: date
    history_start: date = date(2023, 2, 1)
    lookback_days: int = 7
    max_low_sales: int = 8
    min_low_days: int = 4
    max_few_products: int = 5
    corrected: bool = False

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if self.max_low_sales < 0:
            raise ValueError(
                "max_low_sales must not be negative: a day without sales is low"
            )
        if not 1 <= self.min_low_days <= self.window_days:
            raise ValueError(f"min_low_days must lie between 1 and {self.window_days}")

    @property
    def window_days(self) -> int:
        return self.lookback_days + 1

    @property
    def min_good_days(self) -> int:
        """The minimum number of good days in a window for a merchant to be active."""
        return self.window_days - self.min_low_days + 1

    @property
    def window(self) -> DateRange:
        """The date range used to evaluate merchant activity."""
        return DateRange.ending(self.run_date, self.window_days)

    @property
    def history(self) -> DateRange:
        """The date range from ``history_start`` through the run date."""
        return DateRange(self.history_start, self.run_date)

    @property
    def history_months(self) -> DateRange:
        """The history range expanded to full calendar months."""
        return DateRange(self.history_start.replace(day=1), month_end(self.run_date))

    @property
    def run_dates(self) -> DateRange:
        """All run dates whose activity window falls entirely within the history."""
        return DateRange(
            self.history_start + timedelta(self.lookback_days), self.run_date
        )

    @property
    def weekly_run_dates(self) -> DateRange:
        """``run_dates`` trimmed to start and end on the run date's weekday."""
        daily = self.run_dates
        return DateRange(
            daily.first + timedelta((daily.last - daily.first).days % 7), daily.last
        )

    def on(self, run_date: date) -> Settings:
        """Return a copy of these settings with a different run date."""
        return replace(self, run_date=run_date)

    def with_corrections(self, corrected: bool = True) -> Settings:
        return replace(self, corrected=corrected)


# The date is pinned so that default runs are reproducible. Scheduled runs pass their own date.
DEFAULT_SETTINGS = Settings(run_date=date(2024, 1, 28))
