"""Load deliveries into stored tables, and take one out again."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardflow.plans.pipeline import HospitalLoad
from wardflow.schema import KEYS, RAW_TABLES, columns
from wardflow.sources.catalog import apply_defaults, missing_columns
from wardflow.sources.store import COUNTS, TableStore

EVENT_TABLES = ("appointments", "visits", "medical_records", "payments")


def load_all_tables(load: HospitalLoad) -> DataFrame:
    """Load every table of a delivery in foreign-key order; one row of counts for each.

    Tables that the store already holds are not loaded again, so a run that was
    stopped goes on after its last complete table and ends with the same rows.
    """
    rows = []
    for table in RAW_TABLES:
        load.result(table)
        counts = load.store.counts(table, load.delivery)
        rows.append((table, *[counts[c] for c in COUNTS]))
    return load.spark.createDataFrame(rows, "table_name string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def stored_ids(load: HospitalLoad, tables: tuple[str, ...] = EVENT_TABLES) -> DataFrame:
    """Under which id each line of a delivery was stored: table_name, line_no, source_id, stored_id (or null)."""
    out = None
    for table in tables:
        key = KEYS[table][0]
        given = load.raw(table).select("line_no", F.col(key).alias("source_id")).distinct()
        stored = load.result(table).outcome.select("line_no", F.when(F.col("status") == "accepted", F.col(key)).alias("stored_id"))
        part = given.join(stored, "line_no").select(F.lit(table).alias("table_name"), "line_no", "source_id", "stored_id")
        out = part if out is None else out.unionByName(part)
    return out


def withdraw_delivery(spark: SparkSession, store: TableStore, table: str, delivery: str, lines: Mapping[str, DataFrame]) -> None:
    """Take ``delivery`` out of a stored table as if it had never come.

    Lines of later deliveries may have been turned away because of it, or may now
    have to give way to such lines. So later deliveries are judged again from their
    ``lines`` (by delivery) against what is left before them; earlier ones stay
    untouched. All of it takes effect at once. If the table does not hold the
    delivery, nothing changes.
    """
    names = [entry["delivery"] for entry in store.log(table)]
    if delivery not in names:
        return
    place = names.index(delivery)
    before = store.rows(table, names[:place])
    outcomes = {}
    for later in names[place + 1:]:
        load = HospitalLoad(spark, store, raw={table: lines[later]}, delivery=later)
        options = {} if table != "payments" or before is None else {"transactions": before.select("transaction_id")}
        outcomes[later] = load.stage(load.evaluate(table, before, **options), f"{table}-again")
        accepted = outcomes[later].where("status = 'accepted'").select(*columns(table))
        before = accepted if before is None else before.unionByName(accepted)
    store.replace(table, delivery, outcomes)


def load_with_defaults(spark: SparkSession, store: TableStore, batches: Mapping[str, DataFrame], now: datetime,
                       folder: str | None = None) -> DataFrame:
    """Load batches that leave out columns with a default; ``now`` is the time of the load.

    Parents that ``batches`` lacks come from ``folder`` or the store. Returns what
    was filled in for each accepted row: table_name, row_id, column_name, value.
    """
    load = HospitalLoad(spark, store, folder, {t: apply_defaults(batch, t, now) for t, batch in batches.items()})
    out = None
    for table, batch in batches.items():
        filled = missing_columns(batch, table)
        rows = load.result(table).accepted.select(F.col(KEYS[table][0]).alias("row_id"), *[F.col(c).cast("string") for c in filled])
        part = rows.unpivot("row_id", filled, "column_name", "value").select(F.lit(table).alias("table_name"), "row_id", "column_name", "value")
        out = part if out is None else out.unionByName(part)
    return out
