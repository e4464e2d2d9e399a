"""Stored tables: deliveries on top of each other, stops, repeats and withdrawals, on made-up batches."""

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from wardflow.plans.load_all import stored_ids, withdraw_delivery
from wardflow.plans.pipeline import HospitalLoad
from wardflow.session import checkpoint_dir
from wardflow.sources.store import TableStore

DAY, AT = date(2024, 1, 2), datetime(2024, 1, 2, 3, 4, 5)
PAYMENT = ("payment_id long, patient_id long, appointment_id long, record_id long, department_id long, method string, amount decimal(10,2), "
           "payment_date timestamp_ntz, payment_status string, transaction_id string, received_at timestamp_ntz, line_no long")
RECORD = ("record_id long, patient_id long, doctor_id long, department_id long, diagnosis string, severity_level string, "
          "prescription_cost decimal(10,2), record_date date, line_no long")


@pytest.fixture
def store(spark):
    """A store that holds one patient, doctor and department and no events."""
    store = TableStore(spark, f"{checkpoint_dir(spark)}/store-{uuid.uuid4().hex}")
    patients = spark.createDataFrame([(1, "Ann", "Lee", "f", 30, None, None, None, None, 1, DAY, 1)],
                                     "patient_id long, first_name string, last_name string, gender string, age int, height_cm decimal(5,2), "
                                     "weight_kg decimal(5,2), country string, city string, visits_count int, admission_date date, line_no long")
    doctors = spark.createDataFrame([(1, "male", 1)], "doctor_id long, gender string, line_no long")
    departments = spark.createDataFrame([(1, "Heart", "DEP", 1, 0, 9, 1, None, "yes", 1)],
                                        "department_id long, department_name string, department_code string, doctor_id long, current_occupancy int, "
                                        "max_capacity int, num_staff int, working_hours string, emergency_support string, line_no long")
    appointments = spark.createDataFrame([], "appointment_id long, doctor_id long, patient_id long, appointment_date timestamp_ntz, notes string, line_no long")
    load = HospitalLoad(spark, store, raw={"patients": patients, "doctors": doctors, "departments": departments, "appointments": appointments})
    for table in ("patients", "doctors", "departments", "appointments"):
        load.result(table)
    return store


def records(spark, *rows):
    return spark.createDataFrame([(i, 1, 1, 1, diagnosis, "low", Decimal(5), DAY, line) for line, i, diagnosis in rows], RECORD)


def payments(spark, *rows):
    return spark.createDataFrame([(i, 1, None, None, None, "cash", Decimal(line), AT, "completed", t, AT, line) for line, i, t in rows], PAYMENT)


def test_stored_record_ids_are_numbered_on_in_line_order(spark, store):
    first = HospitalLoad(spark, store, raw={"medical_records": records(spark, (1, 1, "flu"), (3, 2, "flu"), (5, 9, "flu"))})
    assert first.medical_records.accepted.count() == 3
    # Line 4 is rejected after it got id 14, so 14 stays unused; line 8 is dropped before and takes none.
    lines = records(spark, (2, 2, "flu"), (4, 1, None), (6, 12, "flu"), (8, 2, "gout"), (10, 9, "flu"))
    second = HospitalLoad(spark, store, raw={"medical_records": lines}, delivery="second")
    got = {r["line_no"]: (r["source_id"], r["stored_id"]) for r in stored_ids(second, ("medical_records",)).collect()}
    assert got == {2: (2, 13), 4: (1, None), 6: (12, 12), 8: (2, None), 10: (9, 15)}
    assert sorted(r[0] for r in store.rows("medical_records").select("record_id").collect()) == [1, 2, 9, 12, 13, 15]
    assert store.counts("medical_records", "second").asDict() | {"version": 0, "folder": ""} == {
        "version": 0, "folder": "", "table_name": "medical_records", "delivery": "second", "largest_id": 15, "input_rows": 5, "dropped_rows": 1, "skipped_rows": 0,
        "repaired_rows": 2, "accepted_rows": 3, "rejected_rows": 1}


def test_a_delivery_counts_once_and_only_when_complete(spark, store):
    lines = payments(spark, (1, 1, "A"), (2, 2, "A"))
    assert [r["payment_id"] for r in _load(spark, store, medical_records=records(spark), payments=lines).payments.accepted.collect()] == [1]
    before = store.rows("payments").collect()
    store._write("payments", "stopped", store.outcome("payments", "first"))  # a load that stopped before its log entry
    assert _load(spark, store, payments=payments(spark, (7, 7, "Z"))).payments.accepted.collect() == before
    assert store.rows("payments").collect() == before


def _load(spark, store, delivery="first", **raw):
    return HospitalLoad(spark, store, raw=raw, delivery=delivery)


def test_a_withdrawn_delivery_leaves_no_trace(spark, store):
    _load(spark, store, medical_records=records(spark)).result("medical_records")
    batches = {"first": payments(spark, (1, 1, "A"), (4, 2, None)), "second": payments(spark, (2, 3, "B"), (5, 4, "C")),
               # Payment 5 gives way to B of the second delivery, payment 3 is a repeat of it; payment 6 wants C as well.
               "third": payments(spark, (3, 5, "B"), (6, 3, "C"), (9, 6, "C"), (12, 7, "A")), "fourth": payments(spark, (13, 8, "C"), (14, 6, "D"))}
    held = []
    for name, lines in batches.items():
        _load(spark, store, name, payments=lines).result("payments")
        held.append(sorted(r["payment_id"] for r in store.rows("payments").collect()))
    assert held == [[1, 2], [1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4, 6]]
    first = store.outcome("payments", "first").collect()
    for _ in range(2):
        withdraw_delivery(spark, store, "payments", "second", batches)
        rows = {r["payment_id"]: (r["transaction_id"], int(r["amount"])) for r in store.rows("payments").collect()}
        assert rows == {1: ("A", 1), 2: (None, 4), 5: ("B", 3), 3: ("C", 6), 6: ("D", 14)}
    assert store.outcome("payments", "first").collect() == first
