"""Staffing jobs over the unit and agency headcount reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardstick.operators import staffing
from yardstick.sources.tables import read_table


def ingest_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both staffing reports in one typed table of headcounts and vacancy rates."""
    return staffing.staffing_table(read_table(spark, data_dir, "unit_staffing"), read_table(spark, data_dir, "agency_staffing"))


def vacancy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies and vacancy rates recomputed for every staffing row."""
    return staffing.vacancy_rates(ingest_staffing(spark, data_dir))


def combine_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each combined unit's headcount rebuilt from its members, beside its stored row."""
    return staffing.combine_units(read_table(spark, data_dir, "unit_staffing"), read_table(spark, data_dir, "unit_members"))


def agency_staffing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit headcounts summed per agency, combined units left out, beside the agency report."""
    return staffing.agency_staffing_totals(
        read_table(spark, data_dir, "unit_staffing"),
        read_table(spark, data_dir, "unit_members"),
        read_table(spark, data_dir, "agency_staffing"),
    )


def overstaffed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose October actual headcount exceeds the November plan."""
    return staffing.overstaffed_units(read_table(spark, data_dir, "unit_staffing"))
