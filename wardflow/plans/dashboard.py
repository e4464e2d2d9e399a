"""Dashboard datasets over the wide table.

Each tab selects wide rows with exact-equality filters ('All' disables one)
and reduces them to a handful of rows; only those reach the driver. Measures
count wide rows, so a doctor with many payments weighs more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from wardflow.functions.text import format_kpi
from wardflow.operators.aggregate import most_common, percent_where, value_counts
from wardflow.operators.relational import apply_filters

STAFF_FILTERS = ("department_name", "gender", "country")
TREATMENT_FILTERS = ("disease_name", "severity_level")
FINANCE_FILTERS = ("payment_status", "method")
ALL_FILTERS = STAFF_FILTERS + TREATMENT_FILTERS + FINANCE_FILTERS


def _select(wide: DataFrame, filters: Mapping[str, str] | None, allowed) -> DataFrame:
    filters = dict(filters or {})
    unknown = set(filters) - set(allowed)
    if unknown:
        raise ValueError(f"filters {sorted(unknown)} are not on this tab; use {list(allowed)}")
    return apply_filters(wide, filters)


def hospital_kpis(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, STAFF_FILTERS)
    out = rows.agg(
        F.count_distinct("doctor_id").alias("total_employees"),
        F.avg(F.col("salary").cast("double")).alias("average_salary"),
        F.count_distinct("department_name").alias("department_count"),
        percent_where("gender", "female").alias("female_pct"),
    )
    return out.select(
        "total_employees", "average_salary", format_kpi("average_salary", 0).alias("average_salary_text"),
        "department_count", "female_pct", format_kpi("female_pct", 1, "%").alias("female_pct_text"))


def employees_by_department(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, STAFF_FILTERS)
    return value_counts(rows, "department_name").orderBy(F.desc("count"), "department_name")


def staff_gender_distribution(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, STAFF_FILTERS)
    return value_counts(rows, "gender", share=True).orderBy(F.desc("count"), "gender")


def salary_by_department(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, STAFF_FILTERS).where(F.col("department_name").isNotNull())
    return (rows.groupBy("department_name").agg(F.avg(F.col("salary").cast("double")).alias("avg_salary"))
            .orderBy("department_name"))


def treatment_kpis(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, TREATMENT_FILTERS)
    out = rows.agg(
        F.count_distinct("patient_id").alias("total_patients"),
        most_common("disease_name").alias("most_common_disease"),
        F.avg(F.col("prescription_cost").cast("double")).alias("average_cost"),
        F.count_distinct("equipment_name").alias("unique_devices"),
    )
    return out.select(
        "total_patients", F.coalesce("most_common_disease", F.lit("N/A")).alias("most_common_disease"),
        "average_cost", format_kpi("average_cost", 2).alias("average_cost_text"), "unique_devices")


def top_diseases(wide: DataFrame, filters: Mapping[str, str] | None = None, k: int = 10) -> DataFrame:
    rows = _select(wide, filters, TREATMENT_FILTERS)
    return value_counts(rows, "disease_name").orderBy(F.desc("count"), "disease_name").limit(k)


def severity_distribution(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, TREATMENT_FILTERS)
    return value_counts(rows, "severity_level", share=True).orderBy(F.desc("count"), "severity_level")


def cost_by_disease(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, TREATMENT_FILTERS).where(F.col("disease_name").isNotNull())
    return (rows.groupBy("disease_name")
            .agg(F.avg(F.col("prescription_cost").cast("double")).alias("avg_cost"))
            .orderBy("disease_name"))


def finance_kpis(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, FINANCE_FILTERS)
    out = rows.agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_revenue"),
        F.avg(F.col("amount").cast("double")).alias("average_transaction"),
        percent_where("payment_status", "completed").alias("completed_pct"),
        most_common("method").alias("most_common_method"),
    )
    return out.select(
        "total_revenue", format_kpi("total_revenue", 0).alias("total_revenue_text"),
        "average_transaction", format_kpi("average_transaction", 2).alias("average_transaction_text"),
        "completed_pct", format_kpi("completed_pct", 1, "%").alias("completed_pct_text"),
        F.coalesce("most_common_method", F.lit("N/A")).alias("most_common_method"))


def payment_status_distribution(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, FINANCE_FILTERS)
    return value_counts(rows, "payment_status", share=True).orderBy(F.desc("count"), "payment_status")


def payment_method_distribution(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, FINANCE_FILTERS)
    return value_counts(rows, "method", share=True).orderBy(F.desc("count"), "method")


def revenue_by_month_year(wide: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    rows = _select(wide, filters, FINANCE_FILTERS).where(F.col("month_year").isNotNull())
    return (rows.groupBy("month_year")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"))
            .orderBy("month_year"))


def dashboard_filter_options(wide: DataFrame) -> DataFrame:
    """Distinct non-NULL values of the seven filter columns, from unfiltered rows.

    One unpivot and one distinct: a single shuffle of at most
    (filters x distinct values) rows after partial aggregation.
    """
    cols = [F.col(c).cast("string").alias(c) for c in ALL_FILTERS]
    long = wide.select(*cols).unpivot([], list(ALL_FILTERS), "filter_name", "value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("filter_name", "value")
