"""One function per job, each taking (spark, folder).

``folder`` holds the raw batches, one Parquet dataset per table
(``<folder>/<table>.parquet``). Each function returns a lazy DataFrame; the
caller decides whether to show, collect or write it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow import __version__
from wardflow.operators import profile as P
from wardflow.plans import analysis as A
from wardflow.plans import care as C
from wardflow.plans import dashboard as D
from wardflow.plans import reports as R
from wardflow.plans.load_all import load_all_tables as _load_all
from wardflow.plans import merge as M
from wardflow.plans.generate import generate_hospital
from wardflow.plans.prepare import analysis_edits
from wardflow.schema import ALL_RAW_TABLES, RAW_TABLES, RULES, WORDS, columns
from wardflow.session import checkpoint_dir
from wardflow.sources.catalog import create_tables
from wardflow.sources.csv_io import export_csv
from wardflow.sources.raw import batch_name, read_raw_tables
from wardflow.sources.store import TableStore
from wardflow.plans.pipeline import HospitalLoad
from wardflow.plans.wide import build_wide_table as _build_wide
from wardflow.operators.lines import first_per_key


_LOADS: dict[tuple[str, str], HospitalLoad] = {}


def _load(spark: SparkSession, folder: str) -> HospitalLoad:
    """The stored tables that the batches of ``folder`` are loaded into.

    They lie under ``spark.checkpoint.dir``, named after the batch files, so all
    jobs and later runs share them, and a changed batch gets tables of its own.
    """
    root = f"{checkpoint_dir(spark)}/wardflow-tables/{__version__}-{batch_name(spark, folder)}"
    key = (spark.sparkContext.applicationId, root)
    if key not in _LOADS:
        _LOADS[key] = HospitalLoad(spark, TableStore(spark, root), folder)
    return _LOADS[key]


# ---------------------------------------------------------------- loads

def load_patients(spark, folder):
    return _load(spark, folder).patients.accepted


def load_doctors(spark, folder):
    return _load(spark, folder).doctors.accepted


def load_departments(spark, folder):
    return _load(spark, folder).departments.accepted


def load_chronic_diseases(spark, folder):
    return _load(spark, folder).chronic_diseases.accepted


def load_appointments(spark, folder):
    return _load(spark, folder).appointments.accepted


def load_visits(spark, folder):
    return _load(spark, folder).visits.accepted


def load_medical_records(spark, folder):
    return _load(spark, folder).medical_records.accepted


def load_payments(spark, folder):
    return _load(spark, folder).payments.accepted


def load_doctor_department(spark, folder):
    return _load(spark, folder).doctor_department.accepted


def load_doctor_phones(spark, folder):
    return _load(spark, folder).doctor_phones.accepted


def load_department_equipment(spark, folder):
    return _load(spark, folder).department_equipment.accepted


# ---------------------------------------------------------------- reports

def payment_summary(spark, folder):
    return R.payment_summary(_load(spark, folder).payments.accepted)


def monthly_revenue(spark, folder):
    return R.monthly_revenue(_load(spark, folder).payments.accepted)


def payment_methods(spark, folder):
    return R.payment_methods(_load(spark, folder).payments.accepted)


def disease_counts(spark, folder):
    return R.disease_counts(_load(spark, folder).disease_links)


def multi_disease_patients(spark, folder):
    return R.multi_disease_patients(_load(spark, folder).disease_links)


def top_doctors_by_visits(spark, folder):
    h = _load(spark, folder)
    return R.top_doctors_by_visits(h.doctors.accepted, h.visits.accepted)


def frequent_patients(spark, folder):
    h = _load(spark, folder)
    return R.frequent_patients(h.patients.accepted, h.visit_lines)


def doctors_per_department(spark, folder):
    h = _load(spark, folder)
    pairs = (h.raw("doctor_department").where("doctor_id IS NOT NULL AND department_id IS NOT NULL")
             .select("doctor_id", "department_id").distinct())
    return R.doctors_per_department(first_per_key(h.raw("departments"), ["department_id"]), pairs)


def new_patients_by_month(spark, folder):
    return R.new_patients_by_month(_load(spark, folder).patients.accepted)


# ---------------------------------------------------------------- dashboard

_WIDE: dict[str, DataFrame] = {}


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table of ``folder``, written once per application and then scanned.

    Dashboard filters are equality predicates, so they reach the Parquet
    scan of the written table as pushed filters.
    """
    h = _load(spark, folder)
    if h.stage.root not in _WIDE:
        wide = _build_wide(h.payment_lines, h.raw("patients"), h.raw("medical_records"), h.raw("departments"),
                           h.raw("appointments"), h.raw("doctors"),
                           h.disease_links.select("patient_id", "disease_name"), h.raw("department_equipment"),
                           stage=h.stage)
        _WIDE[h.stage.root] = h.stage(wide, "wide")
    return _WIDE[h.stage.root]


def build_wide_table(spark, folder):
    return wide_table(spark, folder)


def hospital_kpis(spark, folder):
    return D.hospital_kpis(wide_table(spark, folder))


def employees_by_department(spark, folder):
    return D.employees_by_department(wide_table(spark, folder))


def staff_gender_distribution(spark, folder):
    return D.staff_gender_distribution(wide_table(spark, folder))


def salary_by_department(spark, folder):
    return D.salary_by_department(wide_table(spark, folder))


def treatment_kpis(spark, folder):
    return D.treatment_kpis(wide_table(spark, folder))


def top_diseases(spark, folder):
    return D.top_diseases(wide_table(spark, folder))


def severity_distribution(spark, folder):
    return D.severity_distribution(wide_table(spark, folder))


def cost_by_disease(spark, folder):
    return D.cost_by_disease(wide_table(spark, folder))


def finance_kpis(spark, folder):
    return D.finance_kpis(wide_table(spark, folder))


def payment_status_distribution(spark, folder):
    return D.payment_status_distribution(wide_table(spark, folder))


def payment_method_distribution(spark, folder):
    return D.payment_method_distribution(wide_table(spark, folder))


def revenue_by_month_year(spark, folder):
    return D.revenue_by_month_year(wide_table(spark, folder))


def dashboard_filter_options(spark, folder):
    return D.dashboard_filter_options(wide_table(spark, folder))


# ---------------------------------------------------------------- profiles

def _raw_tables(spark, folder, names=ALL_RAW_TABLES):
    return read_raw_tables(spark, folder, names)


def table_shapes(spark, folder):
    return P.table_shapes(_raw_tables(spark, folder))


def null_profile(spark, folder):
    return P.null_profile(_raw_tables(spark, folder))


def duplicate_profile(spark, folder):
    return P.duplicate_profile(_raw_tables(spark, folder))


# Foreign keys of the raw batches: (child table, column, parent table).
REFERENCES = (
    ("appointments", "patient_id", "patients"), ("visits", "patient_id", "patients"),
    ("medical_records", "patient_id", "patients"), ("payments", "patient_id", "patients"),
    ("patient_chronic_diseases", "patient_id", "patients"),
    ("departments", "doctor_id", "doctors"), ("appointments", "doctor_id", "doctors"),
    ("visits", "doctor_id", "doctors"), ("medical_records", "doctor_id", "doctors"),
    ("doctor_department", "doctor_id", "doctors"), ("doctor_phones", "doctor_id", "doctors"),
    ("medical_records", "department_id", "departments"), ("payments", "department_id", "departments"),
    ("doctor_department", "department_id", "departments"),
    ("department_equipment", "department_id", "departments"),
    ("patient_chronic_diseases", "disease_id", "chronic_diseases"),
    ("payments", "appointment_id", "appointments"), ("payments", "record_id", "medical_records"),
)


def orphan_report(spark, folder):
    return P.orphan_report(_raw_tables(spark, folder), REFERENCES)


ENTITY_TABLES = ("patients", "doctors", "departments", "chronic_diseases", "appointments", "visits",
                 "medical_records", "payments")


def duplicate_key_report(spark, folder):
    return P.duplicate_key_report(_raw_tables(spark, folder, ENTITY_TABLES))


def schema_rule_report(spark, folder):
    """Lines of the raw batches that break the value rules of the stored tables."""
    return P.rule_report(_raw_tables(spark, folder, RULES), RULES, WORDS)


# ---------------------------------------------------------------- analyses

def salary_box_stats(spark, folder):
    return A.salary_box_stats(_load(spark, folder).doctors.accepted)


def salary_outliers(spark, folder):
    return A.salary_outliers(_load(spark, folder).doctors.accepted)


def age_histogram_by_gender(spark, folder):
    return A.age_histogram_by_gender(_load(spark, folder).patients.accepted)


def monthly_income(spark, folder):
    return A.monthly_income(_load(spark, folder).payments.accepted)


def daily_visits(spark, folder):
    return A.daily_visits(_load(spark, folder).visits.accepted)


def revenue_by_specialization(spark, folder):
    h = _load(spark, folder)
    return A.revenue_by_specialization(h.payments.accepted, h.appointments.accepted, h.doctors.accepted)


def rating_salary_correlation(spark, folder):
    return A.rating_salary_correlation(_load(spark, folder).doctors.accepted)


def department_occupancy(spark, folder):
    return A.department_occupancy(_load(spark, folder).departments.accepted)


def rating_distribution_by_specialization(spark, folder):
    return A.rating_distribution_by_specialization(_load(spark, folder).doctors.accepted)


def workload_by_specialization(spark, folder):
    h = _load(spark, folder)
    return A.workload_by_specialization(h.raw("doctor_department"), h.doctors.accepted)


def patient_demographics(spark, folder):
    return A.patient_demographics(_load(spark, folder).patients.accepted)


def appointment_trends(spark, folder):
    return A.appointment_trends(_load(spark, folder).appointments.accepted)


def revenue_by_department(spark, folder):
    h = _load(spark, folder)
    return A.revenue_by_department(h.payments.accepted, h.departments.accepted)


def approx_distinct_patients_by_month(spark, folder):
    return A.approx_distinct_patients_by_month(_load(spark, folder).raw("visits"))


def approx_cost_quantiles_by_diagnosis(spark, folder):
    return A.approx_cost_quantiles_by_diagnosis(_load(spark, folder).raw("medical_records"))


def free_appointment_slots(spark, folder):
    return A.free_appointment_slots(_load(spark, folder).appointments.accepted)


def patient_flow_between_departments(spark, folder):
    """Moves between departments, without records whose patient or department was repaired."""
    h = _load(spark, folder)
    repaired = F.arrays_overlap("_repairs", F.array(F.lit("patient_id"), F.lit("department_id")))
    records = h.medical_records.outcome.where((F.col("status") == "accepted") & ~repaired)
    return A.patient_flow(records, h.departments.accepted)


def forecast_daily_visits(spark, folder):
    return A.forecast_daily_visits(_load(spark, folder).visits.accepted, 2024)


def care_episodes(spark, folder):
    """Episodes of care, without events whose patient was repaired; costs count as delivered."""
    h = _load(spark, folder)
    delivered = h.raw("medical_records").select("line_no", "prescription_cost").distinct()
    records = h.of_known_patients("medical_records").drop("prescription_cost").join(delivered, "line_no")
    return C.care_episodes(h.of_known_patients("visits"), records)


def rebook_double_bookings(spark, folder):
    return C.rebook_double_bookings(_load(spark, folder).appointments.accepted)


def revenue_as_reported(spark, folder):
    """Restated revenue: each payment month as known at every month end."""
    return M.revenue_as_reported(_load(spark, folder).raw("payments"))


# ---------------------------------------------------------------- storage jobs

def _scratch(spark, name: str) -> str:
    return f"{checkpoint_dir(spark)}/wardflow-jobs/{name}-{uuid.uuid4().hex}"


def load_all_tables(spark, folder):
    """Load every batch into the stored tables, going on where an earlier run stopped; one row of counts per table."""
    return _load_all(_load(spark, folder)).select("table_name", "input_rows", "accepted_rows")


def create_hospital_schema(spark, folder):
    """Create the typed tables (database ``hospital``) under a fresh location."""
    return create_tables(spark, "hospital", _scratch(spark, "hospital-db"))


def export_tables_csv(spark, folder):
    return export_csv(_raw_tables(spark, folder), _scratch(spark, "csv-export"))


def merge_payment_updates(spark, folder):
    """Bring every payment of the stored tables to its latest state; merging a batch again changes nothing."""
    h = _load(spark, folder)
    return M.merge_payment_updates(h.store, h.raw("payments"))


def prepare_analysis_tables(spark, folder):
    """Export the stored tables as analyses want them: drawn disease links, a department for every payment.

    Returns the null and duplicate profile of the exported tables.
    """
    h = _load(spark, folder)
    stored = {name: h.stored(name) for name in RAW_TABLES}
    edits = analysis_edits(stored.get, key="payment_id")
    prepared = stored | {name: edit() for name, edit in edits.items() if edit}
    export_csv(prepared, _scratch(spark, "analysis-tables"))
    nulls = P.null_profile(prepared)
    dups = P.duplicate_profile(prepared).select("table_name", "duplicate_rows", "duplicate_pct")
    return nulls.join(dups, "table_name", "inner").orderBy("table_name")


def generate_hospital_tables(spark, folder):
    """Ten times the given batches, made up; returns the payments."""
    return generate_hospital(_raw_tables(spark, folder), _scratch(spark, "generated"))["payments"].select(*columns("payments"))
