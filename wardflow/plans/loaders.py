"""Load raw hospital batches into clean, constraint-checked tables.

Each loader takes the raw batch (one row per delivered line, with its
``line_no``), the accepted rows of its parent tables and optionally the rows
already stored, and returns a :class:`LoadResult`. Its ``outcome`` frame has
one row per distinct input line with

* ``status``: accepted, rejected (a rule or key failed), dropped (the loader
  discards such lines by design) or skipped (the key is already stored);
* ``reason``: why a line was not accepted;
* ``_repairs``: the columns a repair changed, empty for untouched lines;
* the output columns, after cleaning and repair.

Steps run in the order each table's rules prescribe; "first" always means
the smallest ``line_no``. Nothing is collected: every step is a join, a
window partitioned by the table's key, or a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from wardflow.functions.dates import truncate_to_second
from wardflow.functions.numbers import round_half_even, to_flag
from wardflow.functions.phones import normalize_phone
from wardflow.functions.text import blank_to_null, map_values, normalize_text, strip_edges
from wardflow.operators.lines import distinct_lines, once_per_line, rank_lines
from wardflow.operators.numbering import ordered_index
from wardflow.operators.relational import assert_domain, require_columns
from wardflow.operators.staging import passthrough
from wardflow.operators.repair import (
    REPAIRS, impute_category, impute_number, lost_keys, reassign_pairs, regenerate_phones,
    rekey_collisions, remap_many, remap_orphans, replace_keys, suffix_duplicates, with_repairs,
)
from wardflow.schema import (
    GENDERS, KEYS, LENGTHS, RULES, SEVERITY_LEVELS, TABLES, columns,
)

STATUS = "status"
REASON = "reason"
ACCEPTED, REJECTED, DROPPED, SKIPPED = "accepted", "rejected", "dropped", "skipped"


@dataclass
class LoadResult:
    """Outcome of one load; every frame is lazy."""

    table: str
    outcome: DataFrame
    columns: list[str]
    keys: list[str]

    @property
    def accepted(self) -> DataFrame:
        return self.outcome.where(F.col(STATUS) == ACCEPTED).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        return self.outcome.where(F.col(STATUS) == REJECTED).select("line_no", REASON, *self.columns)

    @property
    def repairs(self) -> DataFrame:
        """Accepted rows that a repair changed, with the changed columns."""
        return (self.outcome.where((F.col(STATUS) == ACCEPTED) & (F.size(REPAIRS) > 0))
                .select("line_no", *self.keys, F.col(REPAIRS).alias("repaired_columns")))


# ---------------------------------------------------------------- helpers

def broken_rules(table: str) -> list[tuple[str, Column]]:
    """(reason, condition) for each value rule of the table; the condition holds where a value breaks it."""
    return [(reason, ~F.expr(rule)) for rule, reason in RULES[table].values()]


def too_long(table: str) -> list[tuple[str, Column]]:
    return [(f"{column} longer than {most}", F.length(column) > most) for column, most in LENGTHS[table].items()]


def _outcome_expr(rules) -> Column:
    """First matching (status, reason) of ``rules`` as a struct, or NULL."""
    out = None
    for status, reason, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        val = F.struct(F.lit(status).alias(STATUS), F.lit(reason).alias(REASON))
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out if out is not None else F.lit(None).cast(f"struct<{STATUS}:string,{REASON}:string>")


def _start(df: DataFrame, drop_rules=(), reject_rules=()) -> DataFrame:
    """Set the line state from row rules: drop rules first, then reject rules.

    The state ``_st`` is NULL while a line is pending and a struct
    (status, reason) once settled; every later step only fills a NULL state,
    so each step references the previous state once and plans stay linear.
    """
    rules = [(DROPPED, r, c) for r, c in drop_rules] + [(REJECTED, r, c) for r, c in reject_rules]
    return with_repairs(df.withColumn("_st", _outcome_expr(rules)))


def _set(df: DataFrame, cond: Column, status: str, reason: str) -> DataFrame:
    """Give pending lines matching ``cond`` a status."""
    return _set_many(df, [(reason, cond)], status)


def _set_many(df: DataFrame, rules, status: str) -> DataFrame:
    """Give pending lines the status of the first matching (reason, condition)."""
    expr = _outcome_expr([(status, r, c) for r, c in rules])
    return df.withColumn("_st", F.coalesce(F.col("_st"), expr))


def _first_per_key(df: DataFrame, keys, dup_status: str, dup_reason: str,
                   drop_copies: bool = True, order: str = "line_no") -> DataFrame:
    """Among pending lines keep the first per key; later ones get ``dup_status``.

    Also removes redelivered copies (same ``line_no``) when ``drop_copies``.
    """
    ranked = rank_lines(df, list(keys), valid=F.col("_st").isNull(), order=order)
    if drop_copies:
        ranked = ranked.where(~F.col("_copy"))
    return _set(ranked, F.col("_rank") > 1, dup_status, dup_reason).drop("_copy", "_rank")


def _judge(df: DataFrame, needed, rules) -> DataFrame:
    """Settle pending lines by rules that compare them with others; one row per line is left.

    ``rules`` takes and returns pending lines with their state and the columns
    ``needed``. Only these cross the shuffles of the comparison. The whole lines
    are dealt once, by line number, to meet the states of those that were settled.
    """
    found = _settled(rules(_pending(df).select("line_no", "_st", *needed))).select("line_no", F.col("_st").alias("_found"))
    return (once_per_line(df).join(found.hint("shuffle_hash"), "line_no", "left")
            .withColumn("_st", F.coalesce("_st", "_found")).drop("_found"))


def _skip_stored(df: DataFrame, keys, existing: DataFrame | None, reason: str = "already stored") -> DataFrame:
    if existing is None:
        return df
    keys = list(keys)
    stored = existing.select(*keys).distinct().withColumn("_stored", F.lit(True))
    return _set(df.join(stored, keys, "left"), F.col("_stored"), SKIPPED, reason).drop("_stored")


def _pending(df: DataFrame) -> DataFrame:
    return df.where(F.col("_st").isNull())


def _settled(df: DataFrame) -> DataFrame:
    return df.where(F.col("_st").isNotNull())


def _finish(table: str, parts: list[DataFrame], out_cols: list[str]) -> LoadResult:
    """Union the parts, mark still-pending lines accepted and fix the layout."""
    cols = ["line_no", "_st", REPAIRS, *out_cols]
    outcome = None
    for p in parts:
        p = p.select(*cols)
        outcome = p if outcome is None else outcome.unionByName(p)
    outcome = outcome.select(
        "line_no", F.coalesce(F.col("_st")[STATUS], F.lit(ACCEPTED)).alias(STATUS),
        F.col("_st")[REASON].alias(REASON), REPAIRS, *out_cols)
    return LoadResult(table, outcome, out_cols, list(KEYS[table]))


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(t) for c, t in TABLES[table].items() if c in df.columns})


# ---------------------------------------------------------------- patients

def load_patients(raw: DataFrame, existing: DataFrame | None = None, check: bool = True, stage=passthrough) -> LoadResult:
    """Lower-case gender (no trimming), map m/f, enforce the table's rules.

    An unknown gender aborts the whole load before anything is written.
    """
    df = raw.withColumn("gender", map_values(F.lower("gender"), {"m": "male", "f": "female"}))
    if check:
        assert_domain(df, "gender", GENDERS)
    c = F.col
    df = _start(df, reject_rules=[
        ("first_name is NULL", c("first_name").isNull()),
        ("last_name is NULL", c("last_name").isNull()),
        ("age is NULL", c("age").isNull()),
        ("visits_count is NULL", c("visits_count").isNull()),
        *too_long("patients"), *broken_rules("patients"),
    ])
    df = _first_per_key(df, ["patient_id"], REJECTED, "duplicate patient_id")
    df = _skip_stored(df, ["patient_id"], existing)
    return _finish("patients", [_typed(df, "patients")], columns("patients"))


# ---------------------------------------------------------------- doctors

def load_doctors(raw: DataFrame, existing: DataFrame | None = None, check: bool = True, stage=passthrough) -> LoadResult:
    """Strip and lower-case gender (no synonyms); one row per doctor id.

    Only ``doctor_id`` and ``gender`` are required; other absent columns are
    added as typed NULL.
    """
    raw = require_columns(raw, ["doctor_id", "gender", "line_no"], TABLES["doctors"])
    df = raw.withColumn("gender", normalize_text("gender"))
    if check:
        assert_domain(df, "gender", GENDERS)
    df = _start(df, reject_rules=[("doctor_id is NULL", F.col("doctor_id").isNull())])
    df = _first_per_key(df, ["doctor_id"], REJECTED, "duplicate doctor_id")
    df = _skip_stored(df, ["doctor_id"], existing)
    return _finish("doctors", [_typed(df, "doctors")], columns("doctors"))


# ---------------------------------------------------------------- departments

def load_departments(raw: DataFrame, doctors: DataFrame, existing: DataFrame | None = None,
                     seed: int = 42, stage=passthrough) -> LoadResult:
    """Give every new line a fresh id and suffixed code; repair bad heads.

    New ids continue from the stored maximum (0 when empty) in line order;
    a line rejected later keeps its consumed id unused. The outcome holds the
    file's id as source_department_id next to the new one.
    """
    df = with_repairs(distinct_lines(raw)
                      .withColumn("source_department_id", F.col("department_id"))
                      .withColumnRenamed("doctor_id", "head_doctor_id")
                      .withColumn("_st", _outcome_expr([])))
    if existing is not None:
        stored = existing.select(F.col("department_id").alias("_sid")).distinct().withColumn("_stored", F.lit(True))
        df = _set(df.join(stored, F.col("source_department_id") == F.col("_sid"), "left"),
                  F.col("_stored"), SKIPPED, "department_id already stored").drop("_sid", "_stored")
        top = F.coalesce(existing.select(F.max("department_id")).scalar(), F.lit(0))
    else:
        top = F.lit(0)
    df = stage(df, "departments-lines")
    skipped = _settled(df)
    todo = ordered_index(_pending(df), "line_no", "_new", start=1)
    todo = (todo.withColumn("department_id", (top + F.col("_new")).cast("bigint"))
                .withColumn("department_code", F.concat(F.col("department_code"), F.lit("_"),
                                                         F.col("department_id").cast("string")))
                .drop("_new"))
    todo = todo.withColumn("emergency_support", to_flag("emergency_support"))
    c = F.col
    todo = _set_many(todo, [
        ("emergency_support not yes/no", c("emergency_support").isNull()),
        ("department_name is NULL", c("department_name").isNull()),
        ("max_capacity is NULL", c("max_capacity").isNull()),
        ("num_staff is NULL", c("num_staff").isNull()),
        *broken_rules("departments"), *too_long("departments"),
    ], REJECTED)
    ok = remap_orphans(_pending(todo), "head_doctor_id", doctors, "doctor_id", seed=seed,
                       tag="departments.head_doctor_id", include_null=True)
    skipped = skipped.withColumn("emergency_support", to_flag("emergency_support"))
    parts = [_typed(p, "departments") for p in (ok, _settled(todo), skipped)]
    return _finish("departments", parts, columns("departments"))


# ---------------------------------------------------------------- chronic diseases

def load_chronic_diseases(raw: DataFrame, existing: DataFrame | None = None, stage=passthrough) -> LoadResult:
    """One row per id and per name; names differing only in case are one name.

    Names are not trimmed: ' Gout ' and 'Gout' differ, and so does a doubled
    inner space.
    """
    df = _start(raw, drop_rules=[("disease_id is NULL", F.col("disease_id").isNull()),
                                 ("disease_name is NULL", F.col("disease_name").isNull())])
    df = _first_per_key(df, ["disease_id"], DROPPED, "duplicate disease_id")
    df = _first_per_key(df, ["disease_name"], DROPPED, "duplicate disease_name", drop_copies=False)
    df = df.withColumn("_lname", F.lower("disease_name"))
    if existing is not None:
        ids = existing.select("disease_id").distinct().withColumn("_sid", F.lit(True))
        names = existing.select(F.lower("disease_name").alias("_lname")).distinct().withColumn("_sname", F.lit(True))
        df = _set(df.join(ids, "disease_id", "left"), F.col("_sid"), SKIPPED, "disease_id already stored")
        df = _set(df.join(names, "_lname", "left"), F.col("_sname"), SKIPPED, "disease_name already stored")
        df = df.drop("_sid", "_sname")
    df = _first_per_key(df, ["_lname"], DROPPED, "duplicate disease_name ignoring case", drop_copies=False)
    df = _set_many(df, too_long("chronic_diseases"), REJECTED)
    return _finish("chronic_diseases", [_typed(df, "chronic_diseases")], columns("chronic_diseases"))


# ---------------------------------------------------------------- appointments

def load_appointments(raw: DataFrame, doctors: DataFrame, patients: DataFrame,
                      existing: DataFrame | None = None, stage=passthrough) -> LoadResult:
    """No repair: missing values, unknown parents, long notes and repeated ids reject."""
    c = F.col
    df = _start(raw.withColumn("notes", blank_to_null("notes")), reject_rules=[
        ("appointment_id is NULL", c("appointment_id").isNull()),
        ("doctor_id is NULL", c("doctor_id").isNull()),
        ("patient_id is NULL", c("patient_id").isNull()),
        ("appointment_date is NULL", c("appointment_date").isNull()),
        *too_long("appointments"),
    ])
    lost = lost_keys(_pending(df), [("doctor_id", doctors, "doctor_id", None, False), ("patient_id", patients, "patient_id", None, False)])

    def rules(lines: DataFrame) -> DataFrame:
        lines = _set_many(lines.join(lost.hint("shuffle_hash"), "line_no", "left"),
                          [("unknown doctor_id", c("_lost0")), ("unknown patient_id", c("_lost1"))], REJECTED)
        lines = _first_per_key(lines.select("line_no", "_st", "appointment_id"), ["appointment_id"], REJECTED, "duplicate appointment_id")
        return _skip_stored(lines, ["appointment_id"], existing)

    df = _judge(df, ["appointment_id"], rules)
    return _finish("appointments", [_typed(df, "appointments")], columns("appointments"))


# ---------------------------------------------------------------- visits

def load_visits(raw: DataFrame, patients: DataFrame, existing: DataFrame | None = None,
                seed: int = 42, stage=passthrough) -> LoadResult:
    """Drop incomplete lines, keep the first per visit, repair unknown patients."""
    c = F.col
    df = _start(raw, drop_rules=[("visit_id is NULL", c("visit_id").isNull()),
                                 ("patient_id is NULL", c("patient_id").isNull()),
                                 ("visit_date is NULL", c("visit_date").isNull())])
    lost = lost_keys(_pending(df), [("patient_id", patients, "patient_id", "visits.patient_id", False)], seed)
    df = _judge(df, ["visit_id"], lambda lines: _skip_stored(
        _first_per_key(lines, ["visit_id"], DROPPED, "duplicate visit_id"), ["visit_id"], existing))
    df = replace_keys(df, lost, ["patient_id"], among=c("_st").isNull())
    return _finish("visits", [_typed(df.withColumn("visit_date", F.to_date("visit_date")), "visits")], columns("visits"))


# ---------------------------------------------------------------- medical records

def load_medical_records(raw: DataFrame, patients: DataFrame, doctors: DataFrame,
                         departments: DataFrame, existing: DataFrame | None = None, largest_id: int | None = None,
                         seed: int = 42, stage=passthrough) -> LoadResult:
    """Normalise text, keep one line per id, repair keys, impute severity and cost.

    A line whose id is stored gets a new one, counting up in line order from the
    largest id among stored rows (``largest_id``, by default that of ``existing``)
    and kept lines. A line rejected afterwards leaves its new id unused.
    """
    c = F.col
    df = _start(raw, drop_rules=[(f"{k} is NULL", c(k).isNull()) for k in
                                 ("record_id", "patient_id", "doctor_id", "department_id", "record_date")])
    df = _judge(df, ["record_id"], lambda lines: _first_per_key(lines, ["record_id"], DROPPED, "duplicate record_id"))
    df = df.withColumns({
        "diagnosis": normalize_text("diagnosis", empty_to_null=True),
        "severity_level": normalize_text("severity_level", empty_to_null=True),
    })
    df = stage(df, "medical_records-lines")
    kept = _pending(df)
    if existing is not None:
        kept = stage(rekey_collisions(kept, "record_id", existing, largest=largest_id), "medical_records-ids")
    kept = _set_many(kept, [("diagnosis is NULL", c("diagnosis").isNull()), *too_long("medical_records")], REJECTED)
    ok = remap_many(_pending(kept), [(fk, parents, fk, f"medical_records.{fk}", False) for fk, parents in
                                     (("patient_id", patients), ("doctor_id", doctors), ("department_id", departments))],
                    seed=seed)
    ok = impute_category(ok, "severity_level", SEVERITY_LEVELS, seed=seed, tag="medical_records.severity_level")
    ok = impute_number(ok, "prescription_cost", c("prescription_cost") >= 0, 10, 500, seed=seed,
                       tag="medical_records.prescription_cost", scale=2)
    return _finish("medical_records", [_typed(p, "medical_records") for p in (ok, _settled(kept), with_repairs(_settled(df)))],
                   columns("medical_records"))


# ---------------------------------------------------------------- payments

def load_payments(raw: DataFrame, patients: DataFrame, appointments: DataFrame, records: DataFrame,
                  departments: DataFrame, existing: DataFrame | None = None, transactions: DataFrame | None = None,
                  order: tuple[str, ...] = ("line_no",), seed: int = 42, stage=passthrough) -> LoadResult:
    """Normalise and filter, first line per payment in ``order``, unique transactions, repair keys.

    Drops incomplete or invalid lines, keeps the first line per payment id and
    rejects a transaction id already used by an earlier kept line. ``existing``
    holds the payment ids and ``transactions`` the transaction ids of stored
    payments. Unknown patients are replaced; unknown optional keys become NULL.
    """
    c = F.col
    raw = require_columns(raw, ["payment_id", "patient_id", "method", "amount", "payment_date",
                                "payment_status", "line_no"], TABLES["payments"])
    df = raw.withColumns({
        "method": normalize_text("method"),
        "payment_status": normalize_text("payment_status"),
        "transaction_id": blank_to_null("transaction_id"),
        "payment_date": truncate_to_second("payment_date"),
    })
    df = _start(df, drop_rules=[
        ("patient_id is NULL", c("patient_id").isNull()),
        ("method is NULL", c("method").isNull()),
        ("payment_status is NULL", c("payment_status").isNull()),
        ("amount is NULL", c("amount").isNull()),
        ("payment_date is NULL", c("payment_date").isNull()),
        *broken_rules("payments"),
    ])
    lost = lost_keys(_pending(df), [("patient_id", patients, "patient_id", "payments.patient_id", False),
                                    ("appointment_id", appointments, "appointment_id", None, False),
                                    ("record_id", records, "record_id", None, False),
                                    ("department_id", departments, "department_id", None, False)], seed)
    df = _judge(df, dict.fromkeys(["payment_id", "transaction_id", *order[:-1]]),
                lambda lines: _first_payments(lines, existing, transactions, order))
    df = replace_keys(df, lost, ["patient_id", "appointment_id", "record_id", "department_id"], among=c("_st").isNull())
    return _finish("payments", [_typed(df, "payments")], columns("payments"))


def _first_payments(df: DataFrame, existing: DataFrame | None, transactions: DataFrame | None, order: tuple[str, ...]) -> DataFrame:
    """Settle all lines but the first per payment id and, among those left, the first per transaction id."""
    c = F.col
    df = df.withColumn("_order", F.struct(*order) if len(order) > 1 else c(order[0]))
    df = _first_per_key(df, ["payment_id"], DROPPED, "duplicate payment_id", order="_order")
    df = _skip_stored(df, ["payment_id"], existing)
    if transactions is not None:
        used = (transactions.where(c("transaction_id").isNotNull()).select("transaction_id").distinct()
                .withColumn("_used", F.lit(True)))
        df = _set(df.join(used, "transaction_id", "left"), c("_used"), REJECTED,
                  "transaction_id already stored").drop("_used")
    # Lines without a transaction id get a key of their own, so they never
    # collide and never pile up in one window partition.
    df = df.withColumn("_txn", F.when(c("transaction_id").isNull(),
                                      F.concat(F.lit("\u0000"), c("line_no").cast("string")))
                       .otherwise(c("transaction_id")))
    return _first_per_key(df, ["_txn"], REJECTED, "duplicate transaction_id", drop_copies=False, order="_order")


# ---------------------------------------------------------------- doctor_department

def load_doctor_department(raw: DataFrame, doctors: DataFrame, departments: DataFrame,
                           existing: DataFrame | None = None, seed: int = 42, stage=passthrough) -> LoadResult:
    """Whole-hour workloads, repaired keys, one row per doctor-department pair."""
    c = F.col
    df = _start(raw, drop_rules=[("doctor_id is NULL", c("doctor_id").isNull()),
                                 ("department_id is NULL", c("department_id").isNull())])
    df = impute_number(df, "workload_hours_week", c("workload_hours_week") >= 0, 10, 60, seed=seed,
                       tag="doctor_department.workload_hours_week")
    df = df.withColumn("workload_hours_week", round_half_even("workload_hours_week").cast("int"))
    df = stage(_first_per_key(df, ["doctor_id", "department_id"], DROPPED, "duplicate pair"),
               "doctor_department-lines")
    ok = _pending(df)
    ok = remap_many(ok, [("doctor_id", doctors, "doctor_id", "doctor_department.doctor_id", False),
                         ("department_id", departments, "department_id",
                          "doctor_department.department_id", False)], seed=seed)
    ok = reassign_pairs(stage(ok, "doctor_department-remapped"), "doctor_id", "department_id", doctors,
                        departments, existing, seed=seed, tag="doctor_department", stage=stage)
    ok = _set(ok, c("_unresolved"), REJECTED, "no free doctor-department pair").drop("_unresolved")
    return _finish("doctor_department", [_typed(p, "doctor_department") for p in (ok, _settled(df))],
                   columns("doctor_department"))


# ---------------------------------------------------------------- doctor_phones

def load_doctor_phones(raw: DataFrame, doctors: DataFrame, existing: DataFrame | None = None,
                       seed: int = 42, stage=passthrough) -> LoadResult:
    """Normalise to 11 digits, de-duplicate, repair doctors, generate missing or taken phones."""
    c = F.col
    df = raw.withColumn("phone", normalize_phone("phone"))
    df = _start(df, drop_rules=[("doctor_id is NULL", c("doctor_id").isNull())])
    ranked = rank_lines(df, ["doctor_id", "phone"], valid=c("_st").isNull() & c("phone").isNotNull())
    df = _set(ranked.where(~c("_copy")), c("phone").isNotNull() & (c("_rank") > 1), DROPPED,
              "duplicate phone").drop("_copy", "_rank")
    df = stage(df, "doctor_phones-lines")
    ok = remap_orphans(_pending(df), "doctor_id", doctors, seed=seed, tag="doctor_phones.doctor_id")
    ok = regenerate_phones(stage(ok, "doctor_phones-remapped"), "doctor_id", "phone", existing, seed=seed,
                           tag="doctor_phones.phone", stage=stage)
    ok = _set(ok, c("_unresolved"), REJECTED, "no free phone number").drop("_unresolved")
    return _finish("doctor_phones", [_typed(p, "doctor_phones") for p in (ok, _settled(df))],
                   columns("doctor_phones"))


# ---------------------------------------------------------------- patient_phones

def load_patient_phones(raw: DataFrame, patients: DataFrame, existing: DataFrame | None = None,
                        seed: int = 42, stage=passthrough) -> LoadResult:
    """Trim, keep the first per pair, keep 11-digit phones, skip stored pairs, repair patients."""
    c = F.col
    df = raw.withColumn("phone", strip_edges(c("phone").cast("string")))
    df = _start(df, drop_rules=[("patient_id is NULL", c("patient_id").isNull()),
                                ("phone is NULL", c("phone").isNull())])
    df = _first_per_key(df, ["patient_id", "phone"], DROPPED, "duplicate pair")
    df = _set(df, ~c("phone").rlike(r"\A[0-9]{11}\z"), DROPPED, "phone is not 11 digits")
    df = _skip_stored(df, ["patient_id", "phone"], existing)
    ok = remap_orphans(_pending(df), "patient_id", patients, seed=seed, tag="patient_phones.patient_id")
    return _finish("patient_phones", [_typed(p, "patient_phones") for p in (ok, _settled(df))],
                   columns("patient_phones"))


# ---------------------------------------------------------------- doctor_workplaces

def load_doctor_workplaces(raw: DataFrame, doctors: DataFrame, existing: DataFrame | None = None,
                           seed: int = 42, stage=passthrough) -> LoadResult:
    """First line per pair before trimming, repair doctors, suffix colliding names."""
    c = F.col
    df = _start(raw, drop_rules=[("doctor_id is NULL", c("doctor_id").isNull()),
                                 ("workplace is NULL", c("workplace").isNull())])
    df = _first_per_key(df, ["doctor_id", "workplace"], DROPPED, "duplicate pair")
    df = df.withColumn("workplace", strip_edges("workplace"))
    df = _set_many(df, too_long("doctor_workplaces"), REJECTED)
    ok = remap_orphans(_pending(df), "doctor_id", doctors, seed=seed, tag="doctor_workplaces.doctor_id")
    ok = suffix_duplicates(stage(ok, "doctor_workplaces-remapped"), "doctor_id", "workplace", existing)
    return _finish("doctor_workplaces", [_typed(p, "doctor_workplaces") for p in (ok, _settled(df))],
                   columns("doctor_workplaces"))


# ---------------------------------------------------------------- department_equipment

def load_department_equipment(raw: DataFrame, departments: DataFrame, existing: DataFrame | None = None,
                              seed: int = 42, stage=passthrough) -> LoadResult:
    """Trim names, repair departments, suffix repeated names per department."""
    c = F.col
    df = distinct_lines(raw).withColumn("equipment_name", strip_edges("equipment_name"))
    df = _start(df, drop_rules=[("department_id is NULL", c("department_id").isNull()),
                                ("equipment_name is NULL", c("equipment_name").isNull())])
    df = stage(_set_many(df, too_long("department_equipment"), REJECTED), "department_equipment-lines")
    ok = remap_orphans(_pending(df), "department_id", departments, seed=seed,
                       tag="department_equipment.department_id")
    ok = suffix_duplicates(stage(ok, "department_equipment-remapped"), "department_id", "equipment_name",
                           existing)
    ok = _set(ok, F.length("equipment_name") > 100, REJECTED, "suffixed equipment_name longer than 100")
    return _finish("department_equipment", [_typed(p, "department_equipment") for p in (ok, _settled(df))],
                   columns("department_equipment"))
