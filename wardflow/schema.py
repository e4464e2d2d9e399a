"""Stored hospital tables: columns, keys and allowed values."""

from __future__ import annotations

GENDERS = ("male", "female")
PAYMENT_METHODS = ("cash", "credit_card", "debit_card", "insurance", "online")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
SEVERITY_LEVELS = ("low", "moderate", "high", "critical")

# Raw batch tables in load order: each table's parents come before it.
RAW_TABLES = (
    "patients", "doctors", "chronic_diseases",
    "departments", "appointments", "visits", "doctor_phones",
    "medical_records", "doctor_department", "department_equipment",
    "payments",
)
# Every raw table, including the link table that is read but not loaded.
ALL_RAW_TABLES = (
    "patients", "doctors", "departments", "chronic_diseases", "patient_chronic_diseases",
    "appointments", "visits", "medical_records", "payments", "doctor_department",
    "doctor_phones", "department_equipment",
)

# Stored (clean) table layouts: column name -> Spark SQL type, in order.
TABLES: dict[str, dict[str, str]] = {
    "patients": {
        "patient_id": "bigint", "first_name": "string", "last_name": "string", "gender": "string",
        "age": "int", "height_cm": "decimal(5,2)", "weight_kg": "decimal(5,2)", "country": "string",
        "city": "string", "visits_count": "int", "admission_date": "date",
    },
    "doctors": {
        "doctor_id": "bigint", "first_name": "string", "last_name": "string", "age": "int",
        "email": "string", "gender": "string", "specialization": "string", "graduation_year": "int",
        "university_grade": "string", "educational_degree": "string", "hire_year": "int",
        "years_of_experience": "int", "rating_avg": "decimal(3,2)", "salary": "decimal(10,2)",
    },
    "departments": {
        "department_id": "bigint", "source_department_id": "bigint", "department_name": "string",
        "department_code": "string", "head_doctor_id": "bigint", "current_occupancy": "int",
        "max_capacity": "int", "num_staff": "int", "working_hours": "string",
        "emergency_support": "boolean",
    },
    "chronic_diseases": {"disease_id": "bigint", "disease_name": "string"},
    "appointments": {
        "appointment_id": "bigint", "doctor_id": "bigint", "patient_id": "bigint",
        "appointment_date": "timestamp_ntz", "notes": "string",
    },
    "visits": {"visit_id": "bigint", "patient_id": "bigint", "doctor_id": "bigint", "visit_date": "date"},
    "medical_records": {
        "record_id": "bigint", "patient_id": "bigint", "doctor_id": "bigint", "department_id": "bigint",
        "diagnosis": "string", "severity_level": "string", "prescription_cost": "decimal(10,2)",
        "record_date": "date",
    },
    "payments": {
        "payment_id": "bigint", "patient_id": "bigint", "appointment_id": "bigint", "record_id": "bigint",
        "department_id": "bigint", "method": "string", "amount": "decimal(10,2)",
        "payment_date": "timestamp_ntz", "payment_status": "string", "transaction_id": "string",
    },
    # The latest state of each payment, as updates arrive.
    "payment_states": {
        "payment_id": "bigint", "patient_id": "bigint", "appointment_id": "bigint", "record_id": "bigint",
        "department_id": "bigint", "method": "string", "amount": "decimal(10,2)",
        "payment_date": "timestamp_ntz", "payment_status": "string", "transaction_id": "string",
        "received_at": "timestamp_ntz",
    },
    # Patients who may be registered more than once.
    "persons": {
        "person_id": "bigint", "first_name": "string", "last_name": "string", "gender": "string",
        "age": "int", "height_cm": "decimal(5,2)", "weight_kg": "decimal(5,2)", "country": "string",
        "city": "string", "visits_count": "int", "admission_date": "date",
    },
    "doctor_department": {"doctor_id": "bigint", "department_id": "bigint", "workload_hours_week": "int"},
    "doctor_phones": {"doctor_id": "bigint", "phone": "string"},
    "patient_phones": {"patient_id": "bigint", "phone": "string"},
    "doctor_workplaces": {"doctor_id": "bigint", "workplace": "string"},
    "department_equipment": {"department_id": "bigint", "equipment_name": "string"},
}

KEYS: dict[str, tuple[str, ...]] = {
    "patients": ("patient_id",), "doctors": ("doctor_id",), "departments": ("department_id",),
    "chronic_diseases": ("disease_id",), "appointments": ("appointment_id",), "visits": ("visit_id",),
    "medical_records": ("record_id",), "payments": ("payment_id",),
    "payment_states": ("payment_id",), "persons": ("person_id",),
    "doctor_department": ("doctor_id", "department_id"), "doctor_phones": ("doctor_id", "phone"),
    "patient_phones": ("patient_id", "phone"), "doctor_workplaces": ("doctor_id", "workplace"),
    "department_equipment": ("department_id", "equipment_name"),
}


def columns(table: str) -> list[str]:
    return list(TABLES[table])


def ddl(table: str) -> str:
    """Column list for CREATE TABLE."""
    return ", ".join(f"{c} {t}" for c, t in TABLES[table].items())


def _among(column: str, values: tuple[str, ...]) -> str:
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


# What a value must meet, as SQL, and what to call it if it does not. NULL meets every rule.
RULES: dict[str, dict[str, tuple[str, str]]] = {
    "patients": {
        "gender": (_among("gender", GENDERS), "gender not male or female"),
        "age": ("age BETWEEN 0 AND 120", "age outside 0-120"),
        "height_cm": ("height_cm > 0", "height_cm not above 0"),
        "weight_kg": ("weight_kg > 0", "weight_kg not above 0"),
        "visits_count": ("visits_count >= 0", "visits_count negative"),
    },
    "departments": {
        "max_capacity": ("max_capacity > 0", "max_capacity not above 0"),
        "current_occupancy": ("current_occupancy >= 0", "current_occupancy negative"),
        "num_staff": ("num_staff >= 0", "num_staff negative"),
    },
    "medical_records": {
        "severity_level": (_among("severity_level", SEVERITY_LEVELS), "unknown severity_level"),
        "prescription_cost": ("prescription_cost >= 0", "prescription_cost negative"),
    },
    "payments": {
        "method": (_among("method", PAYMENT_METHODS), "unknown method"),
        "payment_status": (_among("payment_status", PAYMENT_STATUSES), "unknown payment_status"),
        "amount": ("amount >= 0", "negative amount"),
    },
    "doctor_department": {"workload_hours_week": ("workload_hours_week >= 0", "workload_hours_week negative")},
    "doctor_phones": {"phone": (r"phone RLIKE r'\A[0-9]{11}\z'", "phone is not 11 digits")},
}
# Columns of the rules whose words count whatever their case and the space around them.
WORDS = ("gender", "severity_level", "method", "payment_status")

# The most characters that a text may have.
LENGTHS: dict[str, dict[str, int]] = {
    "patients": {"first_name": 50, "last_name": 50, "country": 50, "city": 50},
    "departments": {"department_name": 100, "department_code": 20, "working_hours": 50},
    "chronic_diseases": {"disease_name": 100},
    "appointments": {"notes": 255},
    "medical_records": {"diagnosis": 255},
    "doctor_workplaces": {"workplace": 100},
    "department_equipment": {"equipment_name": 100},
}

# Values of columns that a batch leaves out (not of NULLs), as SQL over the load time ``now``.
DEFAULTS: dict[str, dict[str, str]] = {
    "patients": {"visits_count": "0"},
    "departments": {"current_occupancy": "0", "emergency_support": "false"},
    "medical_records": {"record_date": "to_date(now)"},
    "payments": {"payment_date": "now"},
}
