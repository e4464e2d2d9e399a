"""Exploratory analyses of loaded tables: spreads, histograms, trends, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wardflow.functions.dates import month_key
from wardflow.functions.text import full_name, normalize_text
from wardflow.operators.calendar import resample_count, resample_sum
from wardflow.operators.lines import first_per_key
from wardflow.operators.stats import box_fences, box_stats, correlation, histogram, share_within

MONEY = "decimal(20,2)"


def salary_box_stats(doctors: DataFrame) -> DataFrame:
    out = box_stats(doctors, "specialization", "salary")
    return out.select("specialization", "n", "q1", "median", "q3", "iqr",
                      F.col("lower_whisker").cast("decimal(10,2)").alias("lower_whisker"),
                      F.col("upper_whisker").cast("decimal(10,2)").alias("upper_whisker"),
                      "outliers").orderBy("specialization")


def salary_outliers(doctors: DataFrame) -> DataFrame:
    rows = doctors.where(F.col("specialization").isNotNull() & F.col("salary").isNotNull())
    q = box_stats(rows, "specialization", "salary").select("specialization", "q1", "q3")
    fenced = box_fences(rows, q, "specialization")
    side = F.when(F.col("salary") < F.col("_lo"), F.lit("low")).when(F.col("salary") > F.col("_hi"), F.lit("high"))
    return (fenced.withColumn("side", side).where(F.col("side").isNotNull())
            .select("doctor_id", full_name("first_name", "last_name").alias("doctor_name"), "specialization",
                    "salary", "rating_avg", "side").orderBy("specialization", "salary"))


def age_histogram_by_gender(patients: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(patients, "age", "gender", bins).orderBy("gender", "bin")


def monthly_income(payments: DataFrame) -> DataFrame:
    return resample_sum(payments, "payment_date", "amount", "income")


def daily_visits(visits: DataFrame) -> DataFrame:
    return resample_count(visits, "visit_date", "visits", "visit_date")


def revenue_by_specialization(payments: DataFrame, appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Revenue per specialisation through each payment's appointment and its doctor.

    Payments are summed per appointment before the fact-to-fact join, so
    the join moves at most one row per appointment.
    """
    per_app = (payments.where(F.col("appointment_id").isNotNull()).groupBy("appointment_id")
               .agg(F.sum("amount").alias("_amount")))
    matched = (per_app.join(appointments.select("appointment_id", "doctor_id"), "appointment_id", "inner")
               .join(doctors.select("doctor_id", "specialization"), "doctor_id", "inner"))
    per_spec = matched.groupBy("specialization").agg(F.sum("_amount").cast(MONEY).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return (per_spec.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("revenue").cast("double"),
                                                          total.cast("double")))
            .orderBy(F.desc("revenue"), F.asc_nulls_first("specialization")))


def rating_salary_correlation(doctors: DataFrame) -> DataFrame:
    rows = doctors.where(F.col("rating_avg").isNotNull() & F.col("salary").isNotNull())
    per = rows.groupBy("specialization").agg(*correlation(rows, "rating_avg", "salary"))
    overall = rows.agg(*correlation(rows, "rating_avg", "salary"))
    return (per.select(F.lit("specialization").alias("scope"), "specialization", "n", "correlation")
            .unionByName(overall.select(F.lit("all").alias("scope"),
                                        F.lit(None).cast("string").alias("specialization"), "n", "correlation"))
            .orderBy("scope", F.asc_nulls_first("specialization")))


def department_occupancy(departments: DataFrame) -> DataFrame:
    """Occupancy over capacity per department and per emergency-support group."""
    d = departments.select(
        "department_id", "emergency_support",
        F.col("current_occupancy").cast("bigint").alias("occ"),
        F.when(F.col("current_occupancy").isNotNull(), F.col("max_capacity")).cast("bigint").alias("cap"))
    over = F.coalesce(F.col("occ") > F.col("cap"), F.lit(False))

    def finish(frame: DataFrame) -> DataFrame:
        return frame.withColumn("occupancy_pct", F.when(F.col("capacity") > 0, F.lit(100.0) * F.col("occupancy")
                                                        / F.col("capacity")))

    per = finish(d.select(F.lit("department").alias("level"), "department_id", "emergency_support",
                          F.col("occ").alias("occupancy"), F.col("cap").alias("capacity"),
                          over.cast("bigint").alias("over_capacity")))
    grp = finish(d.groupBy("emergency_support").agg(
        F.sum("occ").alias("occupancy"), F.sum("cap").alias("capacity"),
        F.count_if(over).alias("over_capacity"))
        .select(F.lit("group").alias("level"), F.lit(None).cast("bigint").alias("department_id"),
                "emergency_support", "occupancy", "capacity", "over_capacity"))
    cols = ["level", "department_id", "emergency_support", "occupancy", "capacity", "occupancy_pct",
            "over_capacity"]
    return per.select(*cols).unionByName(grp.select(*cols)).orderBy("level", "department_id", "emergency_support")


def rating_distribution_by_specialization(doctors: DataFrame) -> DataFrame:
    rows = doctors.where(F.col("rating_avg").isNotNull())
    counts = (rows.groupBy("specialization", F.floor("rating_avg").cast("int").alias("band"))
              .agg(F.count(F.lit(1)).alias("doctors")))
    return share_within(counts, "doctors", ["specialization"]).orderBy(F.asc_nulls_first("specialization"), "band")


def workload_by_specialization(assignments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Weekly hours per specialisation from raw assignment lines (first per pair)."""
    rows = assignments.where(F.col("doctor_id").isNotNull() & F.col("department_id").isNotNull()
                             & (F.col("workload_hours_week") >= 0))
    rows = first_per_key(rows, ["doctor_id", "department_id"])
    joined = rows.join(doctors.select("doctor_id", "specialization"), "doctor_id", "inner")
    out = joined.groupBy("specialization").agg(
        F.count_distinct("doctor_id").alias("doctors"), F.count(F.lit(1)).alias("assignments"),
        F.sum(F.col("workload_hours_week").cast("double")).alias("total_hours"))
    return (out.withColumn("avg_hours_per_doctor", F.col("total_hours") / F.col("doctors"))
            .orderBy(F.asc_nulls_first("specialization")))


def patient_demographics(patients: DataFrame) -> DataFrame:
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (patients.groupBy("country", "gender", band.alias("age_band")).agg(F.count(F.lit(1)).alias("patients"))
            .orderBy(F.asc_nulls_first("country"), "gender", "age_band"))


def appointment_trends(appointments: DataFrame) -> DataFrame:
    return (appointments.groupBy(month_key("appointment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("appointments"), F.count_distinct("patient_id").alias("patients"),
                 F.count_distinct("doctor_id").alias("doctors"))
            .orderBy("month"))


def revenue_by_department(payments: DataFrame, departments: DataFrame) -> DataFrame:
    """Revenue per department, summed before the join to the department list."""
    per = (payments.where(F.col("department_id").isNotNull()).groupBy("department_id")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy())
    return (per.join(departments.select("department_id", "department_name"), "department_id", "left")
            .select("department_id", "department_name", "payments", "revenue",
                    F.try_divide(F.lit(100.0) * F.col("revenue").cast("double"), total.cast("double"))
                    .alias("share_pct"))
            .orderBy(F.desc("revenue"), "department_id"))


def approx_distinct_patients_by_month(visits: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per month, exact distinct visits.

    With ``rsd`` = 1.5% a 5% error is more than three standard errors, so
    each month is within 5% of the exact count far more often than 95% of
    the time; the sketch has a fixed size per month. The exact visit count
    is a separate distinct-then-count aggregate: folded into one aggregate,
    Spark's distinct rewrite would carry every sketch through its expanded
    rows.
    """
    rows = visits.where(F.col("visit_date").isNotNull() & F.col("patient_id").isNotNull())
    month = [F.year("visit_date").cast("int").alias("year"), F.month("visit_date").cast("int").alias("month")]
    approx = rows.groupBy(*month).agg(F.approx_count_distinct("patient_id", rsd).cast("double")
                                      .alias("approx_patients"))
    exact = (rows.select(*month, "visit_id").distinct().groupBy("year", "month")
             .agg(F.count(F.lit(1)).alias("exact_visits")))
    return approx.join(exact, ["year", "month"], "inner").orderBy("year", "month")


def approx_cost_quantiles_by_diagnosis(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of cost per diagnosis.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error
    is at most n / ``accuracy`` (0.01% of n by default).
    """
    rows = first_per_key(records, ["record_id"]).select(
        normalize_text("diagnosis", empty_to_null=True).alias("diagnosis"), "prescription_cost")
    rows = rows.where(F.col("diagnosis").isNotNull() & F.col("prescription_cost").isNotNull()
                      & (F.col("prescription_cost") >= 0))
    q = F.percentile_approx("prescription_cost", [0.5, 0.9], accuracy)
    return (rows.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("diagnosis", "n", F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(10,2)").alias("p90"))
            .orderBy("diagnosis"))


def free_appointment_slots(appointments: DataFrame, opens: int = 8, closes: int = 18, minutes: int = 15) -> DataFrame:
    """Free and double-booked slots on each day a doctor has bookings, and the first free one.

    An appointment takes the slot its time lies in; those outside opening
    hours (full hours ``opens`` to ``closes``) are ignored.
    """
    slots = (closes - opens) * 60 // minutes
    since_opening = (F.hour("appointment_date") - opens) * 60 + F.minute("appointment_date")
    taken = (appointments.select("doctor_id", F.to_date("appointment_date").alias("day"),
                                 F.floor(since_opening / minutes).cast("int").alias("slot"))
             .where(F.col("slot").between(0, slots - 1))
             .groupBy("doctor_id", "day", "slot").agg(F.count(F.lit(1)).alias("bookings")))
    days = taken.groupBy("doctor_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("booked_slots"),
        F.count_if(F.col("bookings") > 1).cast("int").alias("double_booked_slots"), F.collect_set("slot").alias("taken"))
    first = F.array_min(F.array_except(F.sequence(F.lit(0), F.lit(slots - 1)), "taken"))
    return days.select("doctor_id", "day", "booked_slots", "double_booked_slots",
                       (F.lit(slots) - F.col("booked_slots")).alias("free_slots"),
                       (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=first * minutes + opens * 60))
                       .alias("first_free"))


def patient_flow(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Moves between departments from each treatment record of a patient to the next one."""
    order = Window.partitionBy("patient_id").orderBy("record_date", "record_id")
    named = records.join(departments.select("department_id", "department_name"), "department_id")
    moves = named.select("patient_id", F.col("department_name").alias("from_department"),
                         F.lead("department_name").over(order).alias("to_department"),
                         F.date_diff(F.lead("record_date").over(order), "record_date").alias("days"))
    return (moves.where(F.col("to_department").isNotNull()).groupBy("from_department", "to_department")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("patient_id").alias("patients"),
                 F.avg("days").alias("avg_days")))


def forecast_daily_visits(visits: DataFrame, year: int, weeks: int = 4) -> DataFrame:
    """Expected visits on each day of ``year``, beside the visits it had.

    The forecast is the mean over the same weekday in the ``weeks`` weeks before
    and after the day 52 weeks earlier, as far as these lie before ``year``.
    Days without visits count 0.
    """
    daily = visits.where(F.col("visit_date").isNotNull()).groupBy(F.col("visit_date").alias("seen")).agg(
        F.count(F.lit(1)).alias("visits"))
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    days = visits.sparkSession.range(1).select(
        F.explode(F.sequence(start, F.make_date(F.lit(year), F.lit(12), F.lit(31)))).alias("visit_date"))
    learned = days.select("visit_date", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks))).alias("week")).select(
        "visit_date", F.date_add("visit_date", F.col("week") * 7 - 364).alias("seen")).where(F.col("seen") < start)
    forecast = learned.join(daily, "seen", "left").groupBy("visit_date").agg(
        F.avg(F.coalesce("visits", F.lit(0))).alias("forecast"))
    return (forecast.join(daily.withColumnRenamed("seen", "visit_date"), "visit_date", "left")
            .select("visit_date", "forecast", F.coalesce("visits", F.lit(0)).alias("actual")).orderBy("visit_date"))
