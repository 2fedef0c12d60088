"""Run settings shared by the rental models.

Models never read the wall clock for business logic: the reference time
``as_of`` and the calendar bounds are explicit, so a rebuild of the same input
gives the same rows.  Only the audit columns (``loaded_at``, ``updated_at``)
record when a run happened.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Reference time of the delivered data, first calendar day and the day after the last one.
DEFAULT_AS_OF = dt.datetime(2025, 11, 15, 12, 0, 0, tzinfo=UTC)
DEFAULT_CALENDAR_START = dt.date(2009, 6, 20)
DEFAULT_CALENDAR_END = dt.date(2026, 2, 20)


@dataclasses.dataclass(frozen=True)
class RunSettings:
    """Parameters of one pipeline run.

    ``calendar_end`` is exclusive.  ``run_at`` fixes the audit timestamp;
    when ``None`` the time of the Spark query is used.
    """

    as_of: dt.datetime = DEFAULT_AS_OF
    calendar_start: dt.date = DEFAULT_CALENDAR_START
    calendar_end: dt.date = DEFAULT_CALENDAR_END
    target_name: str = "dev"
    run_at: dt.datetime | None = None

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.astimezone(UTC).date()

    @property
    def calendar_last_day(self) -> dt.date:
        return self.calendar_end - dt.timedelta(days=1)

    def as_of_lit(self) -> Column:
        return F.lit(self.as_of).cast("timestamp")

    def as_of_date_lit(self) -> Column:
        return F.lit(self.as_of_date)

    def run_time(self) -> Column:
        if self.run_at is None:
            return F.current_timestamp()
        return F.lit(self.run_at).cast("timestamp")

    def with_as_of(self, as_of: dt.datetime) -> "RunSettings":
        return dataclasses.replace(self, as_of=as_of)


DEFAULT_SETTINGS = RunSettings()
