"""Loads deal whole lines out once; lines are compared by the columns that matter alone."""

import contextlib
import io
import re
import uuid

import pytest

from wardflow.plans import loaders as L
from wardflow.schema import TABLES
from wardflow.session import checkpoint_dir
from wardflow.streaming.payments import store_batches


def table(spark, name, **more):
    kinds = TABLES[name] | more | {"line_no": "bigint"}
    return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in kinds.items()))


def shuffles_of(df, column, kind="Exchange"):
    """How many shuffles of the plan, or broadcasts, carry ``column``."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    inputs = re.findall(rf"\(\d+\) {kind}\nInput \[\d+\]: \[(.*)\]", text.getvalue())
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in inputs)


def test_payments_are_dealt_once(spark):
    parents = [table(spark, name) for name in ("patients", "appointments", "medical_records", "departments")]
    assert shuffles_of(L.load_payments(table(spark, "payments"), *parents).outcome, "amount") == 1


@pytest.mark.parametrize("name, column, parents", [
    ("visits", "visit_date", ["patients"]), ("appointments", "notes", ["doctors", "patients"])])
def test_events_are_dealt_once(spark, name, column, parents):
    raw = table(spark, name, visit_date="timestamp_ntz") if name == "visits" else table(spark, name)
    outcome = getattr(L, f"load_{name}")(raw, *[table(spark, p) for p in parents]).outcome
    assert shuffles_of(outcome, column) == 1


def test_growing_parents_are_not_broadcast_for_every_batch(spark, monkeypatch):
    keys = {"patients": "patient_id", "appointments": "appointment_id", "medical_records": "record_id", "departments": "department_id"}
    loaded, load = [], L.load_payments
    monkeypatch.setattr(L, "load_payments", lambda *args, **options: loaded.append(load(*args, **options)) or loaded[-1])
    run = store_batches(spark, f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex}", {name: spark.range(5).toDF(key) for name, key in keys.items()})
    run(table(spark, "payments", received_at="timestamp_ntz"), 0)
    assert shuffles_of(loaded[0].outcome, "_parent", "BroadcastExchange") == 1  # the departments, which stay few
