"""Typed access to the input tables of one source folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carepath.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table (Parquet) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazily opened input tables stored as ``<source_dir>/<name>.parquet``.

    Each attribute is a scan; nothing is read until an action runs, and
    Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def encounters(self) -> DataFrame:
        return self._read("encounters")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")

    @cached_property
    def charge_lines(self) -> DataFrame:
        return self._read("charge_lines")

    @cached_property
    def clinic_groups(self) -> DataFrame:
        return self._read("clinic_groups")

    @cached_property
    def fqhc_sites(self) -> DataFrame:
        return self._read("fqhc_sites")

    @cached_property
    def clinic_group_updates(self) -> DataFrame:
        return self._read("clinic_group_updates")

    @cached_property
    def priority_list_lines(self) -> DataFrame:
        return self._read("priority_list_lines")

    @cached_property
    def rule_codes(self) -> DataFrame:
        return self._read("rule_codes")

    @cached_property
    def rules(self):
        from carepath.rules import Rules
        return Rules.from_codes(self.rule_codes)


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a hand-kept lookup saved as CSV with a header, with its declared schema."""
    from carepath.sources.sinks import CSV_READ
    return spark.read.schema(SCHEMAS[name]).options(**CSV_READ).csv(path)
