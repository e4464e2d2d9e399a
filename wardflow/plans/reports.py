"""Revenue, treatment and staffing reports over loaded tables.

Every report aggregates before it joins, so only one row per group crosses
a shuffle to meet its dimension; partial (map-side) aggregation also takes
the edge off hot keys such as the walk-in clinic's doctor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wardflow.functions.text import full_name

MONEY = "decimal(20,2)"


def _share(part, whole):
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def payment_summary(payments: DataFrame) -> DataFrame:
    """One row: count, total, average, first and last payment time (all statuses)."""
    n = F.count(F.lit(1))
    total = F.sum("amount")
    return payments.agg(
        n.alias("total_payments"),
        total.cast(MONEY).alias("total_revenue"),
        F.try_divide(total.cast("double"), n.cast("double")).alias("avg_payment"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Revenue and count per calendar month of payment; empty months are absent."""
    return (payments.groupBy(F.year("payment_date").cast("int").alias("year"),
                             F.month("payment_date").cast("int").alias("month"))
            .agg(F.sum("amount").cast(MONEY).alias("monthly_revenue"),
                 F.count(F.lit(1)).alias("payment_count"))
            .orderBy("year", "month"))


def payment_methods(payments: DataFrame) -> DataFrame:
    """Count, total and average amount per method, most used first."""
    return (payments.groupBy("method")
            .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").cast(MONEY).alias("total_amount"))
            .withColumn("avg_amount", F.try_divide(F.col("total_amount").cast("double"),
                                                   F.col("count").cast("double")))
            .orderBy(F.desc("count"), "method"))


def disease_counts(links: DataFrame) -> DataFrame:
    """Distinct patients per disease name, largest first.

    ``links`` has (patient_id, disease_id, disease_name), one row per pair.
    """
    return (links.groupBy("disease_name").agg(F.count_distinct("patient_id").alias("patient_count"))
            .orderBy(F.desc("patient_count"), "disease_name"))


def multi_disease_patients(links: DataFrame) -> DataFrame:
    """Patients with two or more distinct diseases, most first."""
    return (links.groupBy("patient_id").agg(F.count_distinct("disease_id").alias("chronic_diseases_count"))
            .where(F.col("chronic_diseases_count") > 1)
            .orderBy(F.desc("chronic_diseases_count"), "patient_id"))


def top_doctors_by_visits(doctors: DataFrame, visits: DataFrame, k: int = 10) -> DataFrame:
    """The k doctors with most visits; ties at the cut go to the smaller id."""
    counts = (visits.where(F.col("doctor_id").isNotNull())
              .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("total_visits")))
    return (counts.join(doctors, "doctor_id", "inner")
            .select("doctor_id", full_name("first_name", "last_name").alias("doctor_name"),
                    "specialization", "total_visits", "rating_avg", "salary")
            .orderBy(F.desc("total_visits"), "doctor_id").limit(k))


def frequent_patients(patients: DataFrame, visits: DataFrame, k: int = 10) -> DataFrame:
    """The k patients with most visits among those with more than one."""
    counts = (visits.groupBy("patient_id").agg(F.count(F.lit(1)).alias("total_visits"))
              .where(F.col("total_visits") > 1))
    return (counts.join(patients, "patient_id", "inner")
            .select("patient_id", full_name("first_name", "last_name").alias("patient_name"),
                    "age", "gender", "total_visits")
            .orderBy(F.desc("total_visits"), "patient_id").limit(k))


def doctors_per_department(departments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Doctor assignments per department name (not distinct doctors), largest first."""
    return (pairs.join(departments.select("department_id", "department_name"), "department_id", "inner")
            .groupBy("department_name").agg(F.count(F.lit(1)).alias("doctor_count"))
            .orderBy(F.desc("doctor_count"), "department_name"))


def new_patients_by_month(patients: DataFrame) -> DataFrame:
    """Patients per (year, month) of first admission; unknown dates form one NULL row."""
    return (patients.groupBy(F.year("admission_date").cast("int").alias("year"),
                             F.month("admission_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_patients"))
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month")))
