"""Loader rules on small hand-built batches, and load laws on the smallest data set."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardflow.operators import lines
from wardflow.operators.relational import DomainError
from wardflow.operators.repair import rekey_collisions, suffix_duplicates, with_repairs
from wardflow.plans import loaders as L
from wardflow.plans.pipeline import HospitalLoad
from wardflow.session import checkpoint_dir
from wardflow.sources.store import TableStore

PATIENT_SCHEMA = ("patient_id bigint, first_name string, last_name string, gender string, age int, "
                  "height_cm decimal(5,2), weight_kg decimal(5,2), country string, city string, "
                  "visits_count int, admission_date date, line_no bigint")


def _patient(pid, gender="f", age=30, line=1, height=None):
    return (pid, "Ann", "Lee", gender, age, height, None, "Oman", None, 1, None, line)


def test_patient_rules_then_first_valid_line(spark):
    raw = spark.createDataFrame([_patient(1, age=200, line=1), _patient(1, age=30, line=2),
                                 _patient(1, age=30, line=2), _patient(2, "M", line=3, height=Decimal("0"))],
                                PATIENT_SCHEMA)
    res = L.load_patients(raw)
    out = {r["line_no"]: (r["status"], r["reason"]) for r in res.outcome.collect()}
    assert out == {1: ("rejected", "age outside 0-120"), 2: ("accepted", None),
                   3: ("rejected", "height_cm not above 0")}
    assert [r["gender"] for r in res.accepted.collect()] == ["female"]


def test_patient_unknown_gender_aborts(spark):
    raw = spark.createDataFrame([_patient(1, gender=" Male ")], PATIENT_SCHEMA)
    with pytest.raises(DomainError):
        L.load_patients(raw)


def test_doctor_gender_trimmed_and_synonyms_abort(spark):
    schema = "doctor_id bigint, gender string, line_no bigint"
    ok = L.load_doctors(spark.createDataFrame([(1, " Male ", 1)], schema))
    assert ok.accepted.first()["gender"] == "male"
    with pytest.raises(DomainError):
        L.load_doctors(spark.createDataFrame([(1, "M", 1)], schema))


def test_chronic_disease_example(spark):
    raw = spark.createDataFrame([(1, "Flu", 1), (1, "Gout", 2), (2, "flu", 3), (3, "Gout", 4)],
                                "disease_id bigint, disease_name string, line_no bigint")
    got = sorted((r[0], r[1]) for r in L.load_chronic_diseases(raw).accepted.collect())
    assert got == [(1, "Flu"), (3, "Gout")]


def test_payment_later_valid_line_wins(spark):
    schema = ("payment_id bigint, patient_id bigint, appointment_id bigint, record_id bigint, "
              "department_id bigint, method string, amount decimal(10,2), payment_date timestamp_ntz, "
              "payment_status string, transaction_id string, received_at timestamp_ntz, line_no bigint")
    t = dt.datetime(2023, 1, 2, 3, 4, 5, 678000)
    raw = spark.createDataFrame([(7, 1, 99, None, None, "Cash ", Decimal("-1"), t, "paid", "", t, 1),
                                 (7, 5, 99, None, None, " CASH", Decimal("5"), t, "Completed", "", t, 2)], schema)
    patients = spark.createDataFrame([(1,)], "patient_id bigint")
    empty = spark.createDataFrame([], "appointment_id bigint, record_id bigint, department_id bigint")
    res = L.load_payments(raw, patients, empty.select("appointment_id"), empty.select("record_id"),
                          empty.select("department_id"))
    row = res.accepted.first()
    assert (row["payment_id"], row["amount"], row["method"]) == (7, Decimal("5.00"), "cash")
    assert row["patient_id"] == 1 and row["appointment_id"] is None and row["transaction_id"] is None
    assert row["payment_date"] == dt.datetime(2023, 1, 2, 3, 4, 5)


def test_rekey_collisions(spark):
    batch = with_repairs(spark.createDataFrame([(3, 1), (2, 2)], "record_id bigint, line_no bigint"))
    stored = spark.createDataFrame([(1,), (2,)], "record_id bigint")
    got = sorted(r[0] for r in rekey_collisions(batch, "record_id", stored).collect())
    assert got == [3, 4]


def test_department_rekey_and_code(spark):
    schema = ("department_id bigint, department_name string, department_code string, doctor_id bigint, "
              "current_occupancy int, max_capacity int, num_staff int, working_hours string, "
              "emergency_support string, line_no bigint")
    raw = spark.createDataFrame([(4, "X", "DEP-AB12", 9, 1, 10, 1, None, " Yes", 1),
                                 (5, "Y", "DEP-CD34", None, 1, 0, 1, None, "no", 2)], schema)
    doctors = spark.createDataFrame([(7,)], "doctor_id bigint")
    stored = spark.createDataFrame([(10, "Z")], "department_id bigint, department_name string")
    res = L.load_departments(raw, doctors, stored)
    rows = {r["line_no"]: r for r in res.outcome.collect()}
    assert rows[1]["department_id"] == 11 and rows[1]["department_code"] == "DEP-AB12_11"
    assert rows[1]["head_doctor_id"] == 7 and rows[1]["emergency_support"] is True
    assert rows[2]["status"] == "rejected"


def test_suffix_duplicates_literal_beats_generated(spark):
    batch = with_repairs(spark.createDataFrame([(1, "X", 1), (1, "x", 2)],
                                               "department_id bigint, equipment_name string, line_no bigint"))
    stored = spark.createDataFrame([(1, "X"), (1, "X_2")], "department_id bigint, equipment_name string")
    got = sorted(r["equipment_name"] for r in suffix_duplicates(batch, "department_id", "equipment_name",
                                                                 stored).collect())
    assert got == ["X_1", "x_3"]


def _store(spark):
    return TableStore(spark, f"{checkpoint_dir(spark)}/loads-{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def small_load(spark, data_dir):
    return HospitalLoad(spark, _store(spark), f"{data_dir}/sf0.001")


@pytest.mark.parametrize("table", ["patients", "doctors", "departments", "chronic_diseases", "appointments",
                                   "visits", "medical_records", "payments", "doctor_department",
                                   "doctor_phones", "department_equipment"])
def test_every_distinct_line_gets_one_status(small_load, table):
    res = small_load.result(table)
    raw = small_load.raw(table)
    lines = raw.select("line_no").distinct().count()
    assert res.outcome.count() == lines
    assert res.outcome.select("line_no").distinct().count() == lines
    keys = res.keys
    acc = res.accepted
    assert acc.count() == acc.select(*keys).distinct().count()


def test_repaired_keys_are_parents(small_load):
    recs = small_load.medical_records.accepted
    for fk, parent in (("patient_id", small_load.patients.accepted), ("doctor_id", small_load.doctors.accepted),
                       ("department_id", small_load.departments.accepted)):
        assert recs.join(parent.select(fk), fk, "left_anti").count() == 0
    sev = {r[0] for r in recs.select("severity_level").distinct().collect()}
    assert sev <= {"low", "moderate", "high", "critical"}
    assert recs.where((F.col("prescription_cost") < 0) | F.col("prescription_cost").isNull()).count() == 0


def test_pair_tables_obey_their_laws(small_load):
    dd = small_load.doctor_department.accepted
    assert dd.where("workload_hours_week < 0 OR workload_hours_week IS NULL").count() == 0
    phones = small_load.doctor_phones.accepted
    assert phones.where(~F.col("phone").rlike(r"^[0-9]{11}$")).count() == 0
    eq = small_load.department_equipment.accepted
    assert eq.count() == eq.select("department_id", F.lower("equipment_name")).distinct().count()


def test_load_is_independent_of_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    a = HospitalLoad(spark, _store(spark), folder).visits.accepted
    raw = spark.read.parquet(f"{folder}/visits.parquet").repartition(7)
    b = HospitalLoad(spark, _store(spark), folder, raw={"visits": raw}).visits.accepted
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_large_batches_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(lines, "TASK_LINES", 10)
    n = 40 * spark.sparkContext.defaultParallelism
    batch = spark.range(n).select(F.col("id").alias("line_no"))
    tasks = lines.once_per_line(batch.unionByName(batch)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == n
    assert max(r["count"] for r in tasks) <= 30
