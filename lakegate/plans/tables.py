"""The landing zone's tables, loaded from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakegate.session import read_table


@dataclass
class LandingTables:
    """Lazy handles on the landing-zone tables stored under one folder."""

    spark: SparkSession
    folder: str

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def files(self) -> DataFrame:
        return self._t("landed_files")

    @property
    def lines(self) -> DataFrame:
        return self._t("landed_lines")

    @property
    def events(self) -> DataFrame:
        return self._t("object_events")

    @property
    def processed(self) -> DataFrame:
        return self._t("processed_cities")

    @property
    def catalog(self) -> DataFrame:
        return self._t("catalog_tables")
