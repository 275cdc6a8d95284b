"""Reading landed inputs and stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives inside a data folder: one Parquet dataset per name."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class Landed:
    """The landed and stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        # An object that repeats a key is valid JSON; without this, it would not parse.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def read_spread(self, name: str) -> DataFrame:
        """Read a table of large text bodies (pages, JSON payloads) so that
        parsing uses every core.

        Parquet splits a scan at row-group boundaries, so a few large landed
        files can give fewer scan tasks than there are cores, and then parsing
        runs in a handful of tasks. Only in that case are the rows spread
        round-robin over the default parallelism; a large landing folder
        already yields many scan tasks and is read as it is, without a shuffle.
        """
        df = self.read(name)
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
        return df

    def city_pages(self) -> DataFrame:
        return self.read_spread("city_pages")

    def relisted_pages(self) -> DataFrame:
        return self.read_spread("relisted_pages")

    def saved_reports(self) -> DataFrame:
        return self.read("saved_reports")

    def weather_payloads(self) -> DataFrame:
        return self.read_spread("weather_payloads")

    def catalog_payloads(self) -> DataFrame:
        return self.read("catalog_payloads")

    def detail_payloads(self) -> DataFrame:
        return self.read_spread("detail_payloads")

    def bike_snapshot(self) -> DataFrame:
        return self.read("bike_snapshot")

    def states(self) -> DataFrame:
        return self.read("states")

    def city_bike(self) -> DataFrame:
        return self.read("city_bike")
