"""Runnable organisation reports over a folder holding ``employees``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.plans import org
from tabulon.sources.tables import read_table


def org_levels(spark: SparkSession, data_dir: str, max_depth: int = 100) -> DataFrame:
    """Each employee's depth below the top of the organisation."""
    return org.org_levels(read_table(spark, data_dir, "employees"), max_depth)


def org_paths(
    spark: SparkSession, data_dir: str, sep: str = " > ", max_depth: int = 100
) -> DataFrame:
    """Each employee's reporting chain of names from the top down."""
    return org.org_paths(read_table(spark, data_dir, "employees"), sep, max_depth)


def org_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total reports and the team's summed hourly rate per manager."""
    return org.org_span_of_control(read_table(spark, data_dir, "employees"))


def org_unreachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees cut off from the top of the organisation, with the reason."""
    return org.org_unreachable(read_table(spark, data_dir, "employees"))


def org_subtree_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee numbers in which every manager's team is one range, for access rules and team reports."""
    return org.org_subtree_ranges(read_table(spark, data_dir, "employees"))
