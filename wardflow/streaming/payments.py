"""Ingest payment lines as they arrive, with the batch loader's rules.

The source is a folder of Parquet files that receives payment lines in
``received_at`` order. Each micro-batch is a delivery to the stored payments
table, loaded on top of the rows already there: "first line per payment" and
"earlier transaction id" follow (received_at, line_no).

The store takes a delivery once and only when it is complete. So a batch that is
replayed after a stop changes nothing, and one that was cut off is done again.

A payment is decided by its first valid line. If that line is rejected because
its transaction id is taken, later lines of the payment are turned away too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from wardflow.operators.staging import Stager
from wardflow.plans import loaders as L
from wardflow.schema import ddl
from wardflow.sources.store import TableStore

TABLE = "payments"


def store_batches(spark: SparkSession, target: str, parents: dict[str, DataFrame]) -> Callable[[DataFrame, int], None]:
    """What to do with each micro-batch: load it into the payments table below ``target``."""
    store = TableStore(spark, target)
    # Parents and stored payments grow. Merged with a batch, they don't pass through the driver again for every one.
    parents = {name: rows if name == "departments" else rows.hint("merge") for name, rows in parents.items()}

    def run(batch: DataFrame, batch_id: int) -> None:
        delivery = f"batch-{batch_id}"
        if store.holds(TABLE, delivery):
            return
        stage = Stager(spark)
        lines = stage(batch, "arrived")
        decided = taken = None
        if store.log(TABLE):
            refused = store.outcome(TABLE).where(F.col("status") == L.REJECTED).select("payment_id")
            decided = store.ids_near(TABLE, lines).unionByName(refused).hint("merge")
            taken = store.rows(TABLE).select("transaction_id").hint("merge")
        result = L.load_payments(lines, parents["patients"], parents["appointments"], parents["medical_records"], parents["departments"],
                                 decided, taken, order=("received_at", "line_no"), stage=stage)
        store.append(TABLE, delivery, result.outcome)
    return run


def ingest_payments(spark: SparkSession, source: str, schema: StructType, parents: dict[str, DataFrame],
                    target: str, checkpoint: str, files_per_batch: int = 1,
                    available_now: bool = True, interval: str = "0 seconds"):
    """Start the ingest stream and return its query.

    With ``available_now`` it ends when all lines that have arrived are stored;
    otherwise it runs on, looking for new ones every ``interval``.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = stream.writeStream.foreachBatch(store_batches(spark, target, parents)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stored_payments(spark: SparkSession, target: str) -> DataFrame:
    """The ingested payments table as it is now."""
    rows = TableStore(spark, target).rows(TABLE)
    return spark.createDataFrame([], ddl(TABLE)) if rows is None else rows
