"""Rule reports, defaults, exports, generated batches and percentiles on small made-up tables."""

import uuid
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.operators.profile import rule_report
from wardflow.plans.generate import generate_hospital, generate_table, unique_number
from wardflow.plans.merge import merge_payment_updates
from wardflow.plans.prepare import analysis_edits, export_database, sample_links
from wardflow.schema import RULES, WORDS
from wardflow.session import checkpoint_dir
from wardflow.sources.catalog import apply_defaults
from wardflow.sources.csv_io import read_csv
from wardflow.sources.store import TableStore


def new_folder(spark):
    return f"{checkpoint_dir(spark)}/tables-{uuid.uuid4().hex}"


def test_rules_count_each_line_once_and_nulls_apart(spark):
    lines = [(1, " Low", Decimal(1)), (1, " Low", Decimal(1)), (2, "severe", Decimal(-1)), (3, "", None), (4, None, Decimal(0))]
    records = spark.createDataFrame(lines, "line_no long, severity_level string, prescription_cost decimal(10,2)")
    phones = spark.createDataFrame([(1, "01234567890"), (2, "01234567890\n"), (3, "0123456789")], "line_no long, phone string")
    rules = {t: RULES[t] for t in ("medical_records", "doctor_phones")}
    got = {tuple(r) for r in rule_report({"medical_records": records, "doctor_phones": phones}, rules, WORDS).collect()}
    assert got == {("medical_records", "severity_level", 4, 1, 2), ("medical_records", "prescription_cost", 4, 1, 1), ("doctor_phones", "phone", 3, 0, 2)}


def test_defaults_fill_absent_columns_only(spark):
    now = datetime(2025, 1, 1, 10)
    without = apply_defaults(spark.createDataFrame([(1,)], "payment_id long"), "payments", now)
    assert without.dtypes[1] == ("payment_date", "timestamp_ntz") and without.first()["payment_date"] == now
    given = spark.createDataFrame([(1, None)], "patient_id long, visits_count int")
    assert apply_defaults(given, "patients", now).collect() == given.collect()


def test_a_damaged_table_does_not_stop_the_export(spark):
    name, folder = f"d{uuid.uuid4().hex}", new_folder(spark)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/database'")
    tables = {"patients": ([(1,), (2,), (None,)], "patient_id long"), "departments": ([(5,), (6,)], "department_id long"),
              "payments": ([(1, None, ""), (2, 9, None)], "line_no long, department_id long, method string"),
              "patient_chronic_diseases": ([(1,)], "patient_id long"), "chronic_diseases": ([(1,)], "disease_id long"), "extra": ([], "a int, b int")}
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.saveAsTable(f"{name}.{table}")
    # Deliberate damage: text where the catalog expects Parquet.
    spark.createDataFrame([("x",)], "value string").write.text(f"{folder}/broken")
    spark.sql(f"CREATE TABLE {name}.broken (a INT) USING parquet LOCATION '{folder}/broken'")
    got = export_database(spark, name, f"{folder}/csv", analysis_edits(lambda table: spark.table(f"{name}.{table}")))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "broken": ("failed", None, None, None), "chronic_diseases": ("exported", 10_000, 2, 0), "departments": ("exported", 2, 1, 0),
        "extra": ("exported", 0, 2, 0), "patient_chronic_diseases": ("removed", None, None, None), "patients": ("exported", 3, 1, 1),
        "payments": ("exported", 2, 3, 1)}
    payments = read_csv(spark, f"{folder}/csv/payments", {"line_no": "bigint", "department_id": "bigint", "method": "string"})
    assert {r["department_id"] for r in payments.collect()} <= {5, 6}


def test_links_have_the_asked_number_and_known_patients(spark):
    links = sample_links(spark.createDataFrame([(3,), (3,), (8,)], "patient_id long"), count=500, diseases=("a", "b"))
    pairs = [tuple(r) for r in links.collect()]
    assert len(pairs) == 500 and set(pairs) == {(3, "a"), (3, "b"), (8, "a"), (8, "b")}


def test_generated_rows_depend_on_seed_and_number_alone(spark):
    sizes = {"patients": 7, "doctors": 3, "appointments": 50, "medical_records": 40, "departments": 4, "payments": 3000}
    rows = generate_table(spark, "payments", sizes).collect()
    assert sorted(rows) == sorted(generate_table(spark, "payments", sizes).repartition(3).collect())
    assert sorted(rows)[:100] == sorted(generate_table(spark, "payments", sizes | {"payments": 100}).collect())
    assert rows != generate_table(spark, "payments", sizes, seed=1).collect()
    assert {r["patient_id"] for r in rows} == set(range(1, 8)) and not any(v is None for r in rows for v in r)


def test_generated_batches_are_stored_compactly(spark):
    folder = new_folder(spark)
    batches = generate_hospital({"patients": spark.range(2_000).toDF("line_no"), "doctors": spark.range(10).toDF("line_no")}, folder)
    batches["patients"].write.option("compression", "snappy").parquet(f"{folder}/plain")
    size = lambda name: spark.read.format("binaryFile").load(f"{folder}/{name}").agg(F.sum("length")).head()[0]
    assert batches["patients"].count() == 20_000 and size("patients.parquet") < 0.8 * size("plain")


@pytest.mark.parametrize("first", [0, 2 ** 40 - 2_000_000])
def test_unique_numbers_never_clash(spark, first):
    numbers = spark.range(first, first + 2_000_000).select(unique_number(F.col("id"), 42).alias("n"))
    assert numbers.distinct().count() == 2_000_000 and numbers.where("n < 0 OR n >= 1099511627776").isEmpty()


def test_merging_in_batches_or_twice_gives_the_latest_state(spark):
    at = datetime(2024, 1, 1)
    schema = ("payment_id long, patient_id long, appointment_id long, record_id long, department_id long, method string, amount decimal(10,2), "
              "payment_date timestamp_ntz, payment_status string, transaction_id string, received_at timestamp_ntz, line_no long")
    line = lambda n, payment, status, hour: (payment, 1, None, None, None, "Cash ", Decimal(1), at, status, "", at.replace(hour=hour), n)
    lines = [line(1, 1, "pending", 1), line(2, 2, "pending", 1), line(3, 1, "completed", 2), line(4, 1, "lost", 3), line(5, 2, "failed", 1)]
    found = []
    for batches in ([lines], [lines[:2], lines[2:], lines[2:]]):
        store = TableStore(spark, new_folder(spark))
        for batch in batches:
            stored = merge_payment_updates(store, spark.createDataFrame(batch, schema))
        found.append(sorted((r["payment_id"], r["payment_status"]) for r in stored.collect()))
    assert found == [[(1, "completed"), (2, "failed")]] * 2


def test_csv_rows_do_not_depend_on_the_columns_read(spark):
    # Made-up damage: the second line has a field too many.
    path = new_folder(spark)
    spark.createDataFrame([("a,b",), ("1,x,y",), ("2.0,31/12/2024 08:30",)], "value string").coalesce(1).write.text(path)
    table = read_csv(spark, path, {"a": "int", "b": "timestamp_ntz"})
    assert [tuple(r) for r in table.select("a").collect()] == [(2,)]
    assert [r["b"] for r in table.collect()] == [datetime(2024, 12, 31, 8, 30)]
