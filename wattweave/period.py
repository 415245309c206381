"""UTC time ranges, used as job parameters and as filters that are pushed down to the file scan."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EARLIEST = datetime.min.replace(tzinfo=UTC)
LATEST = datetime.combine(date.max, time.min, UTC)


def to_utc(value: datetime | date | str) -> datetime:
    """Convert a datetime, date or ISO string to a UTC datetime. Naive values are assumed to be UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def from_epoch(seconds: int) -> datetime:
    """Convert collected epoch seconds to a UTC datetime. Collecting timestamps would use the local time zone."""
    return datetime.fromtimestamp(0, UTC) + timedelta(seconds=seconds)


def format_hour(timestamp: datetime) -> str:
    """Format an hour-aligned timestamp as a sortable, filename-safe string that `to_utc` can parse."""
    return f"{timestamp.date().isoformat()}T{timestamp.hour:02d}"


def _ceil_to_date(timestamp: datetime) -> date:
    """Return the first date that starts at or after an hour-aligned timestamp."""
    return timestamp.date() + DAY if timestamp.hour else timestamp.date()


@dataclass(frozen=True)
class Period:
    """An hour-aligned UTC interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound.utcoffset() != timedelta(0) or bound.time() != time(bound.hour):
                raise ValueError(f"{bound} is not a full hour in UTC")
        if self.end < self.start:
            raise ValueError(
                f"the period ends at {self.end}, before it starts at {self.start}"
            )

    @classmethod
    def between(
        cls, start: datetime | date | str, end: datetime | date | str
    ) -> Period:
        return cls(to_utc(start), to_utc(end))

    @classmethod
    def hour(cls, start: datetime | str) -> Period:
        return cls(to_utc(start), to_utc(start) + HOUR)

    @classmethod
    def before(cls, cutoff: datetime | date | str) -> Period:
        return cls(EARLIEST, to_utc(cutoff))

    @classmethod
    def spanning(cls, days: Collection[date]) -> Period:
        """Return the period from the start of the earliest day to the end of the latest."""
        return cls.between(min(days), max(days) + DAY)

    def with_trailing_days(self, days: int) -> Period:
        """Extend the period back to the start of its first day, plus a lookback of `days` whole days."""
        return Period(to_utc(self.start.date() - days * DAY), self.end)

    def shifted(self, offset: timedelta) -> Period:
        return Period(self.start + offset, self.end + offset)

    def whole_days(self) -> Period:
        """Expand the period to day boundaries on both sides."""
        return Period.between(self.start.date(), _ceil_to_date(self.end))

    def days(self) -> list[date]:
        """Return every date that overlaps the period."""
        start_date = self.start.date()
        return [
            start_date + n * DAY
            for n in range((_ceil_to_date(self.end) - start_date).days)
        ]

    def has_midnight(self) -> bool:
        return _ceil_to_date(self.start) < _ceil_to_date(self.end)

    def holds_time(self, column: str) -> Column:
        return (F.col(column) >= _timestamp_literal(self.start)) & (
            F.col(column) < _timestamp_literal(self.end)
        )

    def holds_date(self, column: str) -> Column:
        """Return a predicate matching dates whose start (midnight) falls within the period."""
        return (F.col(column) >= _date_literal(_ceil_to_date(self.start))) & (
            F.col(column) < _date_literal(_ceil_to_date(self.end))
        )

    def hours(self, spark: SparkSession, column: str) -> DataFrame:
        """Return one row per hour of the period, with the timestamp in `column`."""
        epoch_seconds = spark.range(
            int(self.start.timestamp()), int(self.end.timestamp()), HOUR.seconds
        )
        return epoch_seconds.select(F.timestamp_seconds("id").alias(column))


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.timestamp_seconds(F.lit(int(timestamp.timestamp())))


def _date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")
