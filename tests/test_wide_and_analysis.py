"""The wide table, dashboard filters and analyses against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from wardflow.operators.profile import orphan_report
from wardflow.plans import analysis, dashboard


def test_orphans_are_counted_once_a_line(spark):
    child = spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 5, None), (3, None, None)], "line_no long, a long, b long")
    got = orphan_report({"c": child, "p": spark.createDataFrame([(1,), (1,)], "id long")}, [("c", "a", "p"), ("c", "b", "p")])
    assert {tuple(r) for r in got.collect()} == {("c", "a", "p", 2, 1), ("c", "b", "p", 0, 0)}


def test_free_slots(spark):
    at = lambda h, m: (1, dt.datetime(2024, 1, 1, h, m))
    rows = [at(8, 0), at(8, 14), at(8, 15), at(17, 59), at(18, 0), at(7, 59)]
    got = analysis.free_appointment_slots(spark.createDataFrame(rows, "doctor_id long, appointment_date timestamp_ntz"))
    assert [tuple(r) for r in got.collect()] == [(1, dt.date(2024, 1, 1), 3, 1, 37, dt.datetime(2024, 1, 1, 8, 30))]


def test_patient_flow(spark):
    day = lambda n: dt.date(2024, 1, n)
    records = spark.createDataFrame([(1, 1, 1, day(1)), (3, 1, 2, day(4)), (2, 1, 1, day(4)), (4, 2, 1, day(1))],
                                    "record_id long, patient_id long, department_id long, record_date date")
    names = spark.createDataFrame([(1, "A"), (2, "B")], "department_id long, department_name string")
    assert {tuple(r) for r in analysis.patient_flow(records, names).collect()} == {("A", "A", 1, 1, 3.0), ("A", "B", 1, 1, 0.0)}


def test_forecast_learns_from_earlier_years_only(spark):
    days = [(dt.date(2023, 1, 1) + dt.timedelta(n),) for n in range(365) for _ in range(1 + n % 7)]
    seen = lambda rows: analysis.forecast_daily_visits(spark.createDataFrame(rows, "visit_date date"), 2024).collect()
    got, later = seen(days), seen(days + [(dt.date(2024, 5, 1),)] * 9)
    assert len(got) == 366 and [r["forecast"] for r in got] == [r["forecast"] for r in later]
    assert got[182]["forecast"] == 1 + (182 + 1) % 7 and later[121]["actual"] == 9
