"""Stored tables that grow delivery by delivery.

A table is a folder. Each delivery adds the outcome of its load, every line with
its status and cleaned values, in a folder of its own and then an entry in the log.
Readers go by the log, so they never see half a delivery, and a load that was
stopped is simply done again. The newest entry of a delivery counts, so an entry
can also replace or withdraw it. One run may write at a time.

Next to the rows lies an index of the ids in use, in buckets of neighbouring ids:
a delivery reads only the buckets that its own ids fall into.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, Row, SparkSession, functions as F

from wardflow.schema import KEYS, columns, ddl

#: Ids that share a bucket of the index.
BUCKET_IDS = 1 << 20
#: Tables whose own id is indexed: events, which never stop growing.
INDEXED = ("appointments", "visits", "medical_records", "payments")

COUNTS = ("input_rows", "dropped_rows", "skipped_rows", "repaired_rows", "accepted_rows", "rejected_rows")
_LOG = ("version bigint, table_name string, delivery string, folder string, largest_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _counts(id_column: str) -> list:
    status = F.col("status")
    accepted = status == "accepted"
    return [F.max(F.when(accepted, F.col(id_column))).alias("largest_id"), F.count(F.lit(1)).alias("input_rows"),
            F.count_if(status == "dropped").alias("dropped_rows"), F.count_if(status == "skipped").alias("skipped_rows"),
            F.count_if(accepted & (F.size("_repairs") > 0)).alias("repaired_rows"), F.count_if(accepted).alias("accepted_rows"),
            F.count_if(status == "rejected").alias("rejected_rows")]


class TableStore:
    """The stored tables under one folder of shared storage, as they are when it is opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], _LOG).write.mode("ignore").parquet(f"{self.root}/log")
        # A few numbers for each delivery and table.
        self._entries = spark.read.schema(_LOG).parquet(f"{self.root}/log").orderBy("version").collect()

    def log(self, table: str) -> list[Row]:
        """The current entry of each delivery of ``table``, in the order in which they came."""
        current: dict[str, Row] = {}
        for entry in self._entries:
            if entry["table_name"] == table:
                current[entry["delivery"]] = entry
                if entry["folder"] is None:
                    del current[entry["delivery"]]
        return list(current.values())

    def _commit(self, table: str, entries: Iterable[Mapping]) -> None:
        version = 1 + (self._entries[-1]["version"] if self._entries else 0)
        names = [part.split()[0] for part in _LOG.split(", ")]
        rows = [Row(*names)(*[{"version": version, "table_name": table, **e}.get(n) for n in names]) for e in entries]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self._entries += rows

    def _write(self, table: str, delivery: str, outcome: DataFrame) -> dict:
        folder = f"{delivery}-{uuid.uuid4().hex}"
        seen = Observation()
        outcome.observe(seen, *_counts(KEYS[table][0])).write.partitionBy("status").parquet(f"{self.root}/{table}/lines/folder={folder}")
        if table in INDEXED:
            ids = self._lines(table, [folder]).where("status = 'accepted'").select(F.col(KEYS[table][0]).alias("id"))
            bucket = F.floor(F.col("id") / BUCKET_IDS).alias("bucket")
            ids.select("id", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{table}/ids/folder={folder}")
        return {"delivery": delivery, "folder": folder, **seen.get}

    def append(self, table: str, delivery: str, outcome: DataFrame) -> None:
        """Store the outcome of a load; a delivery that the table already holds changes nothing."""
        if not self.holds(table, delivery):
            self._commit(table, [self._write(table, delivery, outcome)])

    def overwrite(self, table: str, outcome: DataFrame) -> None:
        """Put ``outcome`` in the place of all rows of a table that has a single, current state."""
        self._commit(table, [self._write(table, "current", outcome)])

    def replace(self, table: str, withdrawn: str, outcomes: Mapping[str, DataFrame]) -> None:
        """Take the delivery ``withdrawn`` out and put new ``outcomes`` in the place of later ones, all at once."""
        written = [self._write(table, delivery, outcome) for delivery, outcome in outcomes.items()]
        self._commit(table, [{"delivery": withdrawn}, *written])

    def holds(self, table: str, delivery: str) -> bool:
        return any(e["delivery"] == delivery for e in self.log(table))

    def _read(self, table: str, part: str, folders: Iterable[str], schema: str) -> DataFrame:
        base = f"{self.root}/{table}/{part}"
        return self.spark.read.schema(f"{schema}, folder string").option("basePath", base).parquet(*[f"{base}/folder={f}" for f in folders]).drop("folder")

    def _lines(self, table: str, folders: Iterable[str]) -> DataFrame:
        return self._read(table, "lines", folders, f"line_no bigint, reason string, _repairs array<string>, {ddl(table)}, status string")

    def outcome(self, table: str, delivery: str | None = None) -> DataFrame:
        """All lines of one delivery, or of all, with their status, reason and repairs."""
        return self._lines(table, [e["folder"] for e in self.log(table) if delivery in (None, e["delivery"])])

    def rows(self, table: str, deliveries: Iterable[str] | None = None) -> DataFrame | None:
        """The stored rows, of all deliveries or of those named; None if there is no delivery."""
        wanted = None if deliveries is None else set(deliveries)
        folders = [e["folder"] for e in self.log(table) if wanted is None or e["delivery"] in wanted]
        return self._lines(table, folders).where("status = 'accepted'").select(*columns(table)) if folders else None

    def ids_near(self, table: str, lines: DataFrame) -> DataFrame | None:
        """Stored ids of the buckets that the ids of ``lines`` fall into; None if there is no delivery."""
        entries = self.log(table)
        if not entries:
            return None
        key = KEYS[table][0]
        # One value for each bucket: few, since ids are given out in a row.
        touched = [r[0] for r in lines.where(F.col(key).isNotNull()).select(F.floor(F.col(key) / BUCKET_IDS)).distinct().collect()]
        ids = self._read(table, "ids", [entry["folder"] for entry in entries], "id bigint, bucket bigint")
        return ids.where(F.col("bucket").isin(touched)).select(F.col("id").alias(key))

    def largest_id(self, table: str) -> int | None:
        return max((e["largest_id"] for e in self.log(table) if e["largest_id"] is not None), default=None)

    def counts(self, table: str, delivery: str) -> Row:
        return next(e for e in self.log(table) if e["delivery"] == delivery)
