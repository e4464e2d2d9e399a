"""Upsert payment lines so each payment shows its latest valid state, and report what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wardflow.functions.dates import month_key, truncate_to_second
from wardflow.functions.text import blank_to_null, normalize_text
from wardflow.plans import loaders as L
from wardflow.schema import columns
from wardflow.sources.store import TableStore

TABLE = "payment_states"


def valid_payment_lines(raw: DataFrame) -> DataFrame:
    """Payment lines passing the loader's row rules, ids as given, no repair."""
    df = raw.withColumns({
        "method": normalize_text("method"),
        "payment_status": normalize_text("payment_status"),
        "transaction_id": blank_to_null("transaction_id"),
        "payment_date": truncate_to_second("payment_date"),
    })
    c = F.col
    df = L._start(df, drop_rules=[
        ("patient_id is NULL", c("patient_id").isNull()),
        ("method is NULL", c("method").isNull()),
        ("payment_status is NULL", c("payment_status").isNull()),
        ("amount is NULL", c("amount").isNull()),
        ("payment_date is NULL", c("payment_date").isNull()),
        *L.broken_rules("payments"),
    ])
    return df.where(F.col("_st").isNull()).select(*columns(TABLE), "line_no")


def latest_states(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """The stored payment states after upserting ``lines``.

    Per payment id the row with the latest (received_at, line_no) among stored
    rows and valid incoming lines wins. The result depends only on the set of
    lines seen, so merging the same lines twice, or in batches, gives the same
    rows. ``stored`` must carry ``line_no``.
    """
    incoming = valid_payment_lines(lines)
    both = incoming if stored is None else stored.select(*incoming.columns).unionByName(incoming)
    w = Window.partitionBy("payment_id").orderBy(F.desc("received_at"), F.desc("line_no"))
    return both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_payment_updates(store: TableStore, lines: DataFrame) -> DataFrame:
    """Upsert payment lines into the stored payment states and return the table afterwards."""
    stored = store.outcome(TABLE, "current") if store.log(TABLE) else None
    merged = latest_states(stored, lines).withColumns({
        "status": F.lit(L.ACCEPTED), "reason": F.lit(None).cast("string"), "_repairs": F.array().cast("array<string>")})
    store.overwrite(TABLE, merged)
    return store.rows(TABLE)


def revenue_as_reported(lines: DataFrame) -> DataFrame:
    """What each payment month amounted to as known at the end of each calendar month.

    Of a payment's valid lines received by then, the last one counts. Each
    payment adds to a month's sums when it becomes known and moves its amount
    when a later line changes it; running sums of these changes give the report,
    so no payment is repeated for every month it stays known.
    """
    valid = valid_payment_lines(lines)
    month = F.trunc("received_at", "month")
    known = valid.groupBy("payment_id", month.alias("report")).agg(F.max(F.struct(
        "received_at", "line_no", month_key("payment_date").alias("paid"), "amount",
        F.when(F.col("payment_status") == "completed", F.col("amount")).otherwise(0).alias("completed"))).alias("state"))
    until = F.lead("report").over(Window.partitionBy("payment_id").orderBy("report"))
    change = lambda at, sign: F.struct(
        at.alias("report"), F.lit(sign).alias("payments"), (F.col("state.amount") * sign).alias("total"), (F.col("state.completed") * sign).alias("completed"))
    changes = (known.withColumn("until", until)
               .select("state.paid", F.explode(F.array(change(F.col("report"), 1), change(F.col("until"), -1))).alias("c")).select("paid", "c.*")
               .where("report IS NOT NULL").groupBy("paid", "report")
               .agg(*[F.sum(c).alias(c) for c in ("payments", "total", "completed")]))
    order = Window.partitionBy("paid").orderBy("report")
    last = valid.select(F.max(month)).scalar()
    running = changes.select("paid", "report", *[F.sum(c).over(order).alias(c) for c in ("payments", "total", "completed")],
                             F.coalesce(F.add_months(F.lead("report").over(order), -1), last).alias("until"))
    months = F.explode(F.sequence("report", "until", F.expr("INTERVAL 1 MONTH")))
    return running.where("payments > 0").withColumn("report", months).select(
        F.col("paid").alias("payment_month"), month_key("report").alias("report_month"), F.col("payments").cast("bigint").alias("payments"),
        F.col("total").cast("decimal(20,2)").alias("total_amount"), F.col("completed").cast("decimal(20,2)").alias("completed_amount"))
