"""Synthetic hospital batches of any size, with keys that fit together.

Every value is a function of the seed, the table, the column and the row's number.
So rows can be made anywhere in any order, always come out the same, and need no
shuffle: a reference is computed as one of the numbers that the other table has,
and unique codes are a permutation of the row numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardflow.functions.hashing import draw
from wardflow.plans.prepare import DISEASES
from wardflow.schema import GENDERS, PAYMENT_METHODS, PAYMENT_STATUSES, SEVERITY_LEVELS

FIRST_NAMES = ("Ada", "Ben", "Chloé", "Dina", "Emil", "Fatma", "Goran", "Hana", "Ivo", "Jana", "Karim", "Lena")
LAST_NAMES = ("Abbas", "Berg", "Costa", "Dahl", "Eriksen", "Farouk", "Garcia", "Hassan", "Ito", "Jansen", "Keller", "Lopez")
PLACES = ("Cairo", "Giza", "Aswan", "Luxor", "Suez")
COUNTRIES = ("Egypt", "Jordan", "Oman", "Sudan")
WARDS = ("Cardiology", "Emergency", "Neurology", "Oncology", "Paediatrics", "Radiology", "Surgery", "Urology")
DEVICES = ("Centrifuge", "Defibrillator", "ECG monitor", "Infusion pump", "Microscope", "MRI scanner", "Ventilator", "X-ray unit")
DEGREES, GRADES = ("Bachelor", "Master", "PhD"), ("A", "B", "C", "D")

#: 2^40 numbers can be permuted; an odd factor reaches each of them once.
_SPACE, _FACTOR = 40, 0x9E3779B97F4A7C15 % 2 ** 40 | 1

#: Parquet options for numbered rows with drawn values.
COMPACT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def unique_number(number: Column, seed: int) -> Column:
    """A number below 2^40 that no other ``number`` from 0 to 2^40 gets.

    Each step can be undone: adding, multiplying by an odd factor and mixing high
    bits into low ones, all modulo 2^40.
    """
    mask = F.lit(2 ** _SPACE - 1)
    mixed = number + F.lit(seed % 2 ** 20)
    for _ in range(2):
        low = mixed.bitwiseAND(F.lit(2 ** 20 - 1)) * F.lit(_FACTOR)  # in halves, to stay within 64 bits
        high = F.shiftleft((F.shiftright(mixed, 20) * F.lit(_FACTOR)).bitwiseAND(F.lit(2 ** 20 - 1)), 20)
        mixed = (low + high).bitwiseAND(mask)
        mixed = mixed.bitwiseXOR(F.shiftright(mixed, 20))
    return mixed


class _Table:
    """Ways to draw a value for the rows of one table, numbered from 1 in ``line_no``."""

    def __init__(self, name: str, sizes: Mapping[str, int], seed: int):
        self.name, self.sizes, self.seed = name, sizes, seed

    def whole(self, column: str, low: int, high: int) -> Column:
        return F.lit(low) + F.pmod(draw(self.seed, f"{self.name}.{column}", "line_no"), F.lit(high - low + 1))

    def pick(self, column: str, values: tuple[str, ...]) -> Column:
        return F.get(F.array(*map(F.lit, values)), self.whole(column, 0, len(values) - 1).cast("int"))

    def money(self, column: str, low: int, high: int) -> Column:
        return (self.whole(column, low * 100, high * 100) / 100).cast("decimal(10,2)")

    def moment(self, column: str, unit: int = 1) -> Column:
        """A time in 2023, in steps of ``unit`` seconds."""
        second = self.whole(column, 0, 365 * 86_400 // unit - 1) * unit
        return F.timestamp_seconds(F.lit(1_672_531_200) + second).cast("timestamp_ntz")

    def day(self, column: str) -> Column:
        return F.date_add(F.lit("2023-01-01").cast("date"), self.whole(column, 0, 364).cast("int"))

    def one_of(self, parent: str, column: str) -> Column:
        """An id of the generated table ``parent``."""
        return self.whole(column, 1, self.sizes[parent])

    def digits(self, column: str) -> Column:
        return F.concat(F.lit("01"), F.lpad(self.whole(column, 0, 10 ** 9 - 1).cast("string"), 9, "0"))


def _people(t: _Table) -> dict[str, Column]:
    return {"first_name": t.pick("first_name", FIRST_NAMES), "last_name": t.pick("last_name", LAST_NAMES)}


ID = F.col  # the table's own id is its row number
COLUMNS: dict[str, Callable[[_Table], dict[str, Column]]] = {
    "patients": lambda t: {
        "patient_id": ID("line_no"), **_people(t), "gender": t.pick("gender", GENDERS), "age": t.whole("age", 0, 100).cast("int"),
        "height_cm": t.money("height_cm", 50, 200).cast("decimal(5,2)"), "weight_kg": t.money("weight_kg", 3, 150).cast("decimal(5,2)"),
        "country": t.pick("country", COUNTRIES), "city": t.pick("city", PLACES), "visits_count": t.whole("visits_count", 0, 40).cast("int"),
        "admission_date": t.day("admission_date")},
    "doctors": lambda t: {
        "doctor_id": ID("line_no"), **_people(t), "age": t.whole("age", 30, 70).cast("int"),
        "email": F.concat(F.lit("doctor"), F.col("line_no").cast("string"), F.lit("@hospital.example")), "gender": t.pick("gender", GENDERS),
        "specialization": F.lower(t.pick("specialization", WARDS)), "graduation_year": t.whole("graduation_year", 1980, 2015).cast("int"),
        "university_grade": t.pick("university_grade", GRADES), "educational_degree": t.pick("educational_degree", DEGREES),
        "hire_year": t.whole("hire_year", 2016, 2023).cast("int"), "years_of_experience": t.whole("years_of_experience", 1, 40).cast("int"),
        "rating_avg": t.money("rating_avg", 1, 5).cast("decimal(3,2)"), "salary": t.money("salary", 2_000, 60_000)},
    "departments": lambda t: {
        "department_id": ID("line_no"), "department_name": t.pick("department_name", WARDS),
        "department_code": F.concat(F.lit("D-"), F.hex(unique_number(F.col("line_no"), t.seed))), "doctor_id": t.one_of("doctors", "doctor_id"),
        "current_occupancy": t.whole("current_occupancy", 0, 40).cast("int"), "max_capacity": t.whole("max_capacity", 40, 90).cast("int"),
        "num_staff": t.whole("num_staff", 5, 80).cast("int"), "working_hours": F.lit("8 AM - 6 PM"),
        "emergency_support": t.pick("emergency_support", ("yes", "no"))},
    "chronic_diseases": lambda t: {
        "disease_id": ID("line_no"), "disease_name": F.concat(t.pick("disease_name", DISEASES), F.lit(" type "), F.col("line_no").cast("string"))},
    "patient_chronic_diseases": lambda t: {
        "patient_id": t.one_of("patients", "patient_id"), "disease_id": t.one_of("chronic_diseases", "disease_id")},
    "appointments": lambda t: {
        "appointment_id": ID("line_no"), "doctor_id": t.one_of("doctors", "doctor_id"), "patient_id": t.one_of("patients", "patient_id"),
        "appointment_date": t.moment("appointment_date", 900), "notes": t.pick("notes", ("first visit", "follow-up", "check-up"))},
    "visits": lambda t: {
        "visit_id": ID("line_no"), "patient_id": t.one_of("patients", "patient_id"), "doctor_id": t.one_of("doctors", "doctor_id"),
        "visit_date": t.moment("visit_date"), "received_at": t.moment("visit_date") + F.expr("INTERVAL 5 MINUTES")},
    "medical_records": lambda t: {
        "record_id": ID("line_no"), "patient_id": t.one_of("patients", "patient_id"), "doctor_id": t.one_of("doctors", "doctor_id"),
        "department_id": t.one_of("departments", "department_id"), "diagnosis": t.pick("diagnosis", DISEASES),
        "severity_level": t.pick("severity_level", SEVERITY_LEVELS), "prescription_cost": t.money("prescription_cost", 10, 500),
        "record_date": t.day("record_date")},
    "payments": lambda t: {
        "payment_id": ID("line_no"), "patient_id": t.one_of("patients", "patient_id"), "appointment_id": t.one_of("appointments", "appointment_id"),
        "record_id": t.one_of("medical_records", "record_id"), "department_id": t.one_of("departments", "department_id"),
        "method": t.pick("method", PAYMENT_METHODS), "amount": t.money("amount", 10, 5_000), "payment_date": t.moment("payment_date"),
        "payment_status": t.pick("payment_status", PAYMENT_STATUSES),
        "transaction_id": F.concat(F.lit("TXN-"), F.lpad(F.hex(unique_number(F.col("line_no"), t.seed)), 16, "0")),
        "received_at": t.moment("payment_date") + F.expr("INTERVAL 5 MINUTES")},
    "doctor_department": lambda t: {
        "doctor_id": t.one_of("doctors", "doctor_id"), "department_id": t.one_of("departments", "department_id"),
        "workload_hours_week": t.whole("workload_hours_week", 10, 60).cast("double")},
    "doctor_phones": lambda t: {"doctor_id": t.one_of("doctors", "doctor_id"), "phone": t.digits("phone")},
    "department_equipment": lambda t: {
        "department_id": t.one_of("departments", "department_id"), "equipment_name": t.pick("equipment_name", DEVICES)},
    "patient_phones": lambda t: {"patient_id": t.one_of("patients", "patient_id"), "phone": t.digits("phone")},
    "doctor_workplaces": lambda t: {
        "doctor_id": t.one_of("doctors", "doctor_id"), "workplace": F.concat(t.pick("workplace", PLACES), F.lit(" clinic"))},
}


def generate_table(spark: SparkSession, table: str, sizes: Mapping[str, int], seed: int = 42) -> DataFrame:
    """Rows 1 to ``sizes[table]`` of a batch; references fall among the ids that ``sizes`` gives their tables."""
    values = COLUMNS[table](_Table(table, sizes, seed))
    return spark.range(1, sizes[table] + 1).select(F.col("id").alias("line_no")).select(*[v.alias(c) for c, v in values.items()], "line_no")


def generate_hospital(like: Mapping[str, DataFrame], folder: str, factor: int = 10, seed: int = 42) -> dict[str, DataFrame]:
    """Write a batch for every table, ``factor`` times the distinct lines of those in ``like``, and return them.

    Patient phones and doctor workplaces get a line for each patient and doctor.
    Loaders take the folder like any other; the same seed and sizes give the same rows.
    """
    spark = next(iter(like.values())).sparkSession
    sizes = {name: factor * rows.select(F.count_distinct("line_no")).head()[0] for name, rows in like.items()}
    sizes |= {"patient_phones": sizes["patients"], "doctor_workplaces": sizes["doctors"]}
    out = {}
    for table in sizes:
        path = f"{folder.rstrip('/')}/{table}.parquet"
        # Rows are numbered and drawn values repeat little: stored as differences and in few bits, they take half the space.
        generate_table(spark, table, sizes, seed).write.options(**COMPACT).parquet(path)
        out[table] = spark.read.parquet(path)
    return out
