"""Helpers for timezone-naive local timestamps, independent of the session time zone."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(ts: datetime) -> Column:
    return F.lit(ts.isoformat(" ")).cast("timestamp_ntz")


def format_timestamp(ts: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. ``date_format`` would shift times in a DST gap of the session time zone."""
    return F.substring_index(ts.cast("string"), ".", 1)


def format_run_name(ts: Column) -> Column:
    """Format a run timestamp as a path-safe string, such as ``20260302T053000``."""
    return F.translate(ts.cast("string"), " -:", "T")


def in_lookback_window(ts: Column, as_of: datetime, days: int) -> Column:
    """Check whether ``ts`` falls in the half-open interval ``[as_of - days, as_of)``."""
    return (ts >= timestamp_ntz_literal(as_of - timedelta(days=days))) & (
        ts < timestamp_ntz_literal(as_of)
    )


@dataclass(frozen=True)
class WeeklySchedule:
    """A schedule of weekly runs from ``first`` to ``last``, indexed from 0."""

    first: datetime
    last: datetime

    def time_of(self, week: Column) -> Column:
        return timestamp_ntz_literal(self.first) + F.make_dt_interval(
            (week * 7).cast("int")
        )

    def latest_run(self, ts: Column, days_later: int = 0) -> Column:
        """Return the index of the last run at or before ``ts`` plus ``days_later`` days; it may be out of range."""
        time_of_day = self.first - datetime.combine(
            self.first.date(), datetime.min.time()
        )
        day = (ts - F.make_dt_interval(secs=F.lit(time_of_day.seconds))).cast("date")
        return F.floor((self._days_to(day) + days_later) / 7)

    def earliest_run_from(self, day: Column) -> Column:
        """Return the index of the first run on or after ``day``; it may be out of range."""
        return F.ceil(self._days_to(day) / 7)

    def runs_between(self, earliest: Column, latest: Column) -> Column:
        """Return the scheduled run indices from ``earliest`` to ``latest``, or null if there are none."""
        start = F.greatest(earliest, F.lit(0))
        stop = F.least(latest, F.lit((self.last - self.first).days // 7))
        return F.when((earliest <= latest) & (start <= stop), F.sequence(start, stop))

    def _days_to(self, day: Column) -> Column:
        return F.datediff(day, F.lit(self.first.date().isoformat()).cast("date"))
