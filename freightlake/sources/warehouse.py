"""The warehouse target: dimensions replaced whole, fact years swapped one by one.

The target is a Parquet table store. Each load writes the selected years of a fact into
a new folder ``<root>/facts/<fact>/runs/<write_id>/year=<y>``. One entry of the store's commit log
then points these years at it, so readers see either the old or the new rows of a year, never both,
and years not selected keep pointing at their earlier loads. Loads that run at the same time each
keep their years. With a transactional table format on the cluster the same job maps to
``replaceWhere`` on the year column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.sources import lake as L
from freightlake.sources.commits import CommitLog

NO_YEAR = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null year


def in_years(years: Iterable[int | None]) -> Column:
    """Whether a row is of one of the years; null is a year like any other."""
    known = [y for y in years if y is not None]
    return F.coalesce(F.col("year").isin(*known), F.lit(None in years))


class ParquetWarehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/commits")

    def _record(self, places: dict[str, str | None], load_id: str) -> None:
        """Point tables or years of facts at folders, in one step."""
        while True:
            number, state = self.log.latest()
            if self.log.create(number + 1, {**state, **{name: {"folder": folder, "load": load_id} for name, folder in places.items()}}):
                return

    def _years(self, fact: str) -> dict[int | None, dict]:
        """Where each year of a fact is, and which load put it there."""
        start = f"facts/{fact}/"
        found = {name.removeprefix(start): place for name, place in self.log.latest()[1].items() if name.startswith(start)}
        return {None if year == NO_YEAR else int(year): place for year, place in found.items()}

    def replace_dimension(self, name: str, df: DataFrame, load_id: str) -> int:
        folder = f"{self.root}/dims/{name}/runs/{L.new_run_id()}"
        n = L.write_table(df, folder)
        self._record({f"dims/{name}": folder}, load_id)
        return n

    def replace_years(self, fact: str, df: DataFrame, years: list[int | None], load_id: str) -> dict[int | None, int]:
        """Write the rows of ``years`` and swap each of those years in; returns rows per
        year as written."""
        path = f"{self.root}/facts/{fact}/runs/{L.new_run_id()}"
        sel = df.filter(in_years(years))
        (sel.hint("rebalance", "year").write.mode("errorifexists").option("compression", "zstd")
         .partitionBy("year").parquet(path))
        back = self.spark.read.schema(df.schema).parquet(path)
        written = {r["year"]: r["n"] for r in back.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
                   .collect()}
        if written:
            self._record({f"facts/{fact}/{NO_YEAR if y is None else y}": path for y in written}, load_id)
        return written

    def years(self, fact: str) -> set[int | None]:
        """Years of a fact that hold rows now."""
        return {year for year, place in self._years(fact).items() if place["folder"]}

    def empty_years(self, fact: str, years: list[int | None], load_id: str) -> None:
        """Record years as empty; their files stay."""
        self._record({f"facts/{fact}/{NO_YEAR if y is None else y}": None for y in years}, load_id)

    def loaded(self, fact: str, load_id: str) -> set[int | None]:
        """Years of a fact that a load has put in place."""
        return {year for year, place in self._years(fact).items() if place["load"] == load_id}

    def read_fact(self, fact: str, schema) -> DataFrame:
        by_folder: dict[str, list[int | None]] = defaultdict(list)
        for year, place in self._years(fact).items():
            if place["folder"]:
                by_folder[place["folder"]].append(year)
        out = self.spark.createDataFrame([], schema)
        for base, years in by_folder.items():
            part = (self.spark.read.schema(schema).option("basePath", base)
                    .parquet(*[f"{base}/year={NO_YEAR if y is None else y}" for y in years]))
            out = out.unionByName(part)
        return out

    def read_dimension(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.log.latest()[1][f"dims/{name}"]["folder"])
