"""Read feeds from and export tables to a relational database over JDBC."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from wattweave.columns import BLOCK
from wattweave.period import Period
from wattweave.sources.base import Source
from wattweave.sources.csv import nan_to_null
from wattweave.sources.schemas import Feed, Table

DEFAULT_CONNECTIONS = 16


class JdbcSource(Source):
    """A JDBC source with one table per input. `options` are Spark JDBC options, such as `user`.

    Reads are partitioned by data block range across connections, and filters are pushed down to the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self.options = {"url": url, **(options or {})}
        self.connections = connections

    def _reader(self, table: Table) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self.options, dbtable=table.name
        )

    def has(self, table: Table) -> bool:
        try:
            self._reader(table).load()
        except Py4JJavaError as error:
            # Unknown tables raise SQLSTATE class 42. A connection failure must not be treated as a missing table.
            if "SQLSTATE: 42" in str(error):
                return False
            raise
        return True

    def read(self, table: Table) -> DataFrame:
        return self._read_in_ranges(table, None)

    def read_period(self, feed: Feed, period: Period | None) -> DataFrame:
        df = self._read_in_ranges(feed, period)
        return df.filter(feed.within(period)) if period else df

    def _read_in_ranges(self, table: Table, period: Period | None) -> DataFrame:
        """Query the period's partition bounds, then read the table in parallel. The bounds do not filter rows."""
        partition_column = (
            BLOCK if BLOCK in table.schema.names else table.schema.names[0]
        )
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        quoted = {
            name.lower(): dialect.quoteIdentifier(name)
            for name in self._reader(table).load().columns
        }
        bounds_query = f"SELECT MIN({quoted[partition_column]}) AS lowest, MAX({quoted[partition_column]}) AS highest FROM {table.name}"
        if period:
            days = (period.start.date(), period.whole_days().end.date())
            start_literal, end_literal = (
                f"{{d '{day}'}}" if table.is_daily else f"{{ts '{day} 00:00:00'}}"
                for day in days
            )
            bounds_query += f" WHERE {quoted[table.time_column]} BETWEEN {start_literal} AND {end_literal}"
        min_value, max_value = (
            self.spark.read.format("jdbc")
            .options(**self.options, query=bounds_query)
            .load()
            .first()
        )
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": int(min_value or 0),
            "upperBound": int(max_value or 0) + 1,
        }
        df = (
            self._reader(table)
            .options(**partition_options, numPartitions=self.connections)
            .load()
        )
        return nan_to_null(
            df.select(
                *(df[f.name].cast(f.dataType).alias(f.name) for f in table.schema)
            )
        )

    def append(self, df: DataFrame, table_name: str) -> None:
        """Append rows to a table, creating it if needed. Unlike a warehouse load, this is not idempotent."""
        options = {
            **self.options,
            "dbtable": table_name,
            "numPartitions": self.connections,
        }
        df.write.format("jdbc").options(**options).mode("append").save()
