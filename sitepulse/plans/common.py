"""Shared plumbing of the batch jobs: prepared session and lazy tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse import session as sp_session
from sitepulse.operators import documents
from sitepulse.sources import tables


class Inputs:
    """The input tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = sp_session.prepare(spark)
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.source_dir, name)

    @cached_property
    def uplinks(self) -> DataFrame:
        return self.table("uplinks")

    @cached_property
    def documents(self) -> DataFrame:
        """Distinct documents (copies of an id count once)."""
        return documents.distinct_documents(self.uplinks)

    @cached_property
    def timed_uplinks(self) -> DataFrame:
        """Documents that have an event time, copies included. Copies are equal, so jobs
        filter first and drop copies of what is left, which shuffles less."""
        good, _ = documents.split_event_time(self.uplinks)
        return good

    @cached_property
    def timed_documents(self) -> DataFrame:
        """Distinct documents that have an event time."""
        return documents.distinct_documents(self.timed_uplinks)

    @cached_property
    def history(self) -> DataFrame:
        return self.table("sensor_history")

    @cached_property
    def marks(self) -> DataFrame:
        return self.table("ingest_marks")

    @cached_property
    def horizons(self) -> DataFrame:
        return self.table("horizons")

    @cached_property
    def range_rules(self) -> DataFrame:
        return self.table("range_rules")

    @cached_property
    def donor_config(self) -> DataFrame:
        return self.table("donor_config")

    @cached_property
    def saved_models(self) -> DataFrame:
        return self.table("saved_models")

    @cached_property
    def archive(self) -> DataFrame:
        """The long-term reading history."""
        return self.table("reading_archive")

    @cached_property
    def frame_profile(self) -> DataFrame:
        return self.table("frame_profile")


def non_air(df: DataFrame) -> DataFrame:
    """Documents outside the Air family (the family routing of the stream)."""
    fam = documents.family_of()
    return df.filter(fam.isNull() | (fam != "Air"))
