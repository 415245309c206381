"""Common interface for input data sources."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wattweave.period import Period
from wattweave.sources.schemas import Feed, Table


class MissingTablesError(FileNotFoundError):
    """Raised when tables required by a job do not exist."""


class Source(ABC):
    """Base class for reading feeds and stations with their declared schemas. Plans and jobs accept any source."""

    spark: SparkSession

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read all raw rows of the table, including duplicates."""

    def read_period(self, feed: Feed, period: Period | None) -> DataFrame:
        """Read the feed's rows within `period`, or all rows if `period` is None."""
        return (
            self.read(feed).filter(feed.within(period)) if period else self.read(feed)
        )

    def require(self, tables: Iterable[Table]) -> None:
        """Check that the tables exist, failing fast with a `MissingTablesError` that lists all missing ones."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise MissingTablesError(f"missing tables: {', '.join(missing)}")
