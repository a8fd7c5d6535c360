"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlake.sources.schemas import SCHEMAS, SOURCE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table, scanned with its declared schema (filters and projections push down)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def discover_tables(spark: SparkSession, source_dir: str) -> list[str]:
    """Names of the tables stored in a folder (``<name>.parquet`` files or folders),
    sorted; a table added to the folder is picked up without configuration."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(path)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))


class Sources:
    """Lazy accessor for the source tables of one folder: ``Sources(spark, d).order_head``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in SOURCE_TABLES}
