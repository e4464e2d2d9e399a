"""Every dashboard dataset on a small made-up wide table: unfiltered, filtered and with an empty selection."""

from decimal import Decimal

import pytest

from wardflow.plans import dashboard as D

COLUMNS = ("payment_id long, patient_id long, doctor_id long, department_name string, country string, gender string, salary decimal(10,2), "
           "disease_name string, severity_level string, prescription_cost decimal(10,2), equipment_name string, method string, "
           "payment_status string, amount decimal(10,2), month_year string, diagnosis string")
ROWS = [
    (1, 1, 7, "Heart", "Oman", "female", Decimal(100), "gout", "low", Decimal(10), "lamp", "cash", "completed", Decimal(5), "2024-01", "flu"),
    (2, 1, 7, "Heart", "Oman", "female", Decimal(100), "gout", "high", Decimal(30), "scanner", "cash", "failed", Decimal(7), "2024-02", "flu"),
    (3, 2, 8, "Lungs", "Chad", "male", Decimal(300), "asthma", "low", None, None, "online", "completed", Decimal(9), "2024-01", "flu"),
    (4, 3, None, None, "Chad", None, None, None, None, None, None, "online", "completed", None, None, None),
]


@pytest.fixture(scope="module")
def wide(spark):
    return spark.createDataFrame(ROWS, COLUMNS).cache()


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_staff(wide):
    kpis = D.hospital_kpis(wide).first()
    assert (kpis["total_employees"], kpis["department_count"]) == (2, 2)
    assert D.hospital_kpis(wide, {"department_name": "Lungs"}).first()["total_employees"] == 1
    assert D.hospital_kpis(wide, {"department_name": "none"}).first()["total_employees"] == 0
    assert dict(rows(D.employees_by_department(wide))) == {"Heart": 2, "Lungs": 1}
    assert {r[0]: r[1] for r in rows(D.staff_gender_distribution(wide))} == {"female": 2, "male": 1}
    assert dict(rows(D.salary_by_department(wide))) == {"Heart": 100.0, "Lungs": 300.0}
    assert rows(D.employees_by_department(wide, {"department_name": "none"})) == []


def test_treatment(wide):
    kpis = D.treatment_kpis(wide).first()
    assert (kpis["total_patients"], kpis["most_common_disease"], kpis["average_cost"], kpis["unique_devices"]) == (3, "gout", 20.0, 2)
    assert D.treatment_kpis(wide, {"disease_name": "none"}).first()["most_common_disease"] == "N/A"
    assert rows(D.top_diseases(wide)) == [("gout", 2), ("asthma", 1)] and rows(D.top_diseases(wide, k=1)) == [("gout", 2)]
    assert {r[0]: r[1] for r in rows(D.severity_distribution(wide))} == {"low": 2, "high": 1}
    assert dict(rows(D.cost_by_disease(wide))) == {"gout": 20.0, "asthma": None}


def test_finance(wide):
    assert {r[0]: r[1] for r in rows(D.payment_status_distribution(wide))} == {"completed": 3, "failed": 1}
    assert {r[0]: r[1:] for r in rows(D.payment_method_distribution(wide))} == {"cash": (2, 50.0), "online": (2, 50.0)}
    assert rows(D.revenue_by_month_year(wide)) == [("2024-01", Decimal("14.00")), ("2024-02", Decimal("7.00"))]
    assert rows(D.revenue_by_month_year(wide, {"method": "cash"})) == [("2024-01", Decimal("5.00")), ("2024-02", Decimal("7.00"))]
    assert rows(D.revenue_by_month_year(wide, {"method": "none"})) == []


def test_filters_offer_each_value_once(wide):
    offered = rows(D.dashboard_filter_options(wide))
    assert ("method", "cash") in offered and len(offered) == len(set(offered)) and all(v is not None for _, v in offered)
