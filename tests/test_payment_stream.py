"""Payments are decided the same way in one micro-batch, in several, and when one is replayed."""

import uuid
from datetime import datetime
from decimal import Decimal

from wardflow.session import checkpoint_dir
from wardflow.sources.store import TableStore
from wardflow.streaming.payments import store_batches, stored_payments

RAW = ("payment_id bigint, patient_id bigint, appointment_id bigint, record_id bigint, department_id bigint, method string, "
       "amount decimal(10,2), payment_date timestamp_ntz, payment_status string, transaction_id string, received_at timestamp_ntz, line_no bigint")


def lines(spark, *rows):
    at = datetime(2024, 1, 1)
    return spark.createDataFrame([(p, 1, None, None, None, "cash", Decimal("5.00"), at, "completed", t, at.replace(minute=n), n) for n, p, t in rows], RAW)


def parents_of(spark):
    keys = {"patients": "patient_id", "appointments": "appointment_id", "medical_records": "record_id", "departments": "department_id"}
    return {name: spark.createDataFrame([(1,)], f"{key} bigint") for name, key in keys.items()}


def test_batches_and_replays_give_the_same_payments(spark):
    parents = parents_of(spark)
    # Payment 2's first line reuses the transaction of payment 1, so the payment is refused for good.
    first, second = ((1, 1, "A"), (2, 2, "A")), ((3, 2, "B"), (4, 3, "C"))
    found = []
    for batches in ([first + second], [first, second]):
        target = f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex}"
        run = store_batches(spark, target, parents)
        for n, rows in enumerate(batches):
            run(lines(spark, *rows), n)
            run(lines(spark, *rows), n)  # replayed after its commit
        found.append(sorted(r["payment_id"] for r in stored_payments(spark, target).collect()))
    assert found == [[1, 3], [1, 3]]


def test_stored_payments_are_not_sent_to_every_task(spark, monkeypatch, capsys):
    append = TableStore.append

    def explained(store, table, delivery, outcome):
        outcome.explain()
        append(store, table, delivery, outcome)

    monkeypatch.setattr(TableStore, "append", explained)
    run = store_batches(spark, f"{checkpoint_dir(spark)}/stream-{uuid.uuid4().hex}", parents_of(spark))
    run(lines(spark, (1, 1, "A")), 0)
    capsys.readouterr()
    run(lines(spark, (2, 2, "B")), 1)
    plan = capsys.readouterr().out
    assert "SortMergeJoin [transaction_id" in plan
    assert not any(f"BroadcastHashJoin [{key}#" in plan for key in ("transaction_id", "payment_id", "_pick"))
