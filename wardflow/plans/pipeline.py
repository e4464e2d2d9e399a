"""The hospital loads, wired in foreign-key order into stored tables.

``HospitalLoad`` brings one delivery of raw batches into a :class:`TableStore`.
A table is loaded when it, or a table that refers to it, is first asked for, and
only if the store does not hold the delivery yet. So reports share one load, a
stopped run goes on where it was, and a further delivery finds the rows of
earlier ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.operators.staging import Stager
from wardflow.plans import loaders as L
from wardflow.schema import KEYS, columns
from wardflow.sources.raw import read_raw
from wardflow.sources.store import INDEXED, TableStore

#: Loader and parent tables of each table.
LOADERS = {
    "patients": (L.load_patients, ()),
    "doctors": (L.load_doctors, ()),
    "chronic_diseases": (L.load_chronic_diseases, ()),
    "departments": (L.load_departments, ("doctors",)),
    "appointments": (L.load_appointments, ("doctors", "patients")),
    "visits": (L.load_visits, ("patients",)),
    "medical_records": (L.load_medical_records, ("patients", "doctors", "departments")),
    "payments": (L.load_payments, ("patients", "appointments", "medical_records", "departments")),
    "doctor_department": (L.load_doctor_department, ("doctors", "departments")),
    "doctor_phones": (L.load_doctor_phones, ("doctors",)),
    "department_equipment": (L.load_department_equipment, ("departments",)),
    "patient_phones": (L.load_patient_phones, ("patients",)),
    "doctor_workplaces": (L.load_doctor_workplaces, ("doctors",)),
}


class HospitalLoad:
    """One delivery: the batches of ``raw``, and those of ``folder`` where ``raw`` has none.

    Without a ``folder``, tables that ``raw`` lacks keep the rows of earlier deliveries.
    """

    def __init__(self, spark: SparkSession, store: TableStore, folder: str | None = None,
                 raw: Mapping[str, DataFrame] | None = None, delivery: str = "first"):
        self.spark = spark
        self.store = store
        self.folder = folder
        self.delivery = delivery
        self.stage = Stager(spark)
        self._raw = dict(raw or {})
        self._results: dict[str, L.LoadResult] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.folder is None:
                raise KeyError(f"no raw batch for {name}")
            self._raw[name] = read_raw(self.spark, self.folder, name)
        return self._raw[name]

    def result(self, table: str) -> L.LoadResult:
        """The outcome of this delivery's batch of ``table``, loading it first if need be."""
        if table not in self._results:
            if not self.store.holds(table, self.delivery):
                self.store.append(table, self.delivery, self._evaluate(table))
            self._results[table] = L.LoadResult(table, self.store.outcome(table, self.delivery), columns(table), list(KEYS[table]))
        return self._results[table]

    def _evaluate(self, table: str) -> DataFrame:
        """The outcome of loading the batch on top of all stored rows."""
        if table not in INDEXED:
            return self.evaluate(table, self.store.rows(table))
        options = {}
        if table == "payments" and self.store.log(table):
            options["transactions"] = self.store.rows(table).select("transaction_id")
        if table == "medical_records":
            options["largest_id"] = self.store.largest_id(table)
        return self.evaluate(table, self.store.ids_near(table, self.raw(table)), **options)

    def evaluate(self, table: str, existing: DataFrame | None, **options) -> DataFrame:
        """The outcome of loading the batch on top of ``existing`` rows; nothing is stored."""
        loader, parents = LOADERS[table]
        return loader(self.raw(table), *map(self.stored, parents), existing=existing, stage=self.stage, **options).outcome

    def stored(self, table: str) -> DataFrame:
        """All stored rows of ``table``, those of this delivery included."""
        if self.folder is not None or table in self._raw:
            self.result(table)
        rows = self.store.rows(table)
        if rows is None:
            raise KeyError(f"{table} has no stored rows")
        return rows

    def __getattr__(self, table: str) -> L.LoadResult:
        """Tables by name: ``load.payments`` is ``load.result("payments")``."""
        if table in LOADERS:
            return self.result(table)
        raise AttributeError(table)

    @cached_property
    def visit_lines(self) -> DataFrame:
        """Accepted visit lines with patient ids as delivered, before any repair."""
        return self._as_delivered("visits", ["patient_id"])

    @cached_property
    def payment_lines(self) -> DataFrame:
        """Accepted payment lines with ids as delivered, before any repair."""
        return self._as_delivered("payments", ["patient_id", "appointment_id", "record_id", "department_id"])

    def _as_delivered(self, table: str, references: list[str]) -> DataFrame:
        """Accepted rows of ``table``; where a repair changed a reference, the delivered one is put back."""
        accepted = self.result(table).outcome.where("status = 'accepted'")
        repaired = F.size("_repairs") > 0
        given = self.raw(table).select("line_no", *[F.col(c).alias(f"_{c}") for c in references])
        restored = (accepted.where(repaired).drop(*references).join(given, "line_no").dropDuplicates(["line_no"])
                    .withColumnsRenamed({f"_{c}": c for c in references}))
        return accepted.where(~repaired).unionByName(restored).select(*columns(table))

    def of_known_patients(self, table: str) -> DataFrame:
        """Accepted rows of ``table`` whose patient was accepted as delivered, with line_no."""
        outcome = self.result(table).outcome
        return outcome.where((F.col("status") == "accepted") & ~F.array_contains("_repairs", "patient_id"))

    @cached_property
    def disease_links(self) -> DataFrame:
        """Distinct (patient_id, disease_id) links whose patient and disease were accepted."""
        links = self.raw("patient_chronic_diseases").select("patient_id", "disease_id").distinct()
        links = links.join(self.patients.accepted.select("patient_id"), "patient_id", "left_semi")
        return links.join(self.chronic_diseases.accepted, "disease_id", "inner")
