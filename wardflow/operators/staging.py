"""Write intermediate results to shared storage and read them back.

A staged frame is computed once, written as Parquet under
``<spark.checkpoint.dir>/wardflow-stages/<run id>/<name>`` and replaced by a
scan of those files. That cuts the lineage (a lost executor recomputes from
the written files, not from the raw batches) and keeps later plans small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardflow.session import checkpoint_dir


class Stager:
    """Stages frames under one run folder; ``enabled=False`` passes frames through."""

    def __init__(self, spark: SparkSession, enabled: bool = True, root: str | None = None):
        self.spark = spark
        self.enabled = enabled
        self._root = root
        self._names: set[str] = set()

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = f"{checkpoint_dir(self.spark)}/wardflow-stages/{uuid.uuid4().hex}"
        return self._root

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        if not self.enabled:
            return df
        base, n = name, 1
        while name in self._names:
            n += 1
            name = f"{base}-{n}"
        self._names.add(name)
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def passthrough(df: DataFrame, name: str) -> DataFrame:
    return df
