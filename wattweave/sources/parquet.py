"""Parquet source for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattweave.sources.base import Source
from wattweave.sources.folders import Folder
from wattweave.sources.schemas import Table


class ParquetSource(Source):
    """A source that reads each table from a `<table>.parquet` file or directory under `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))
