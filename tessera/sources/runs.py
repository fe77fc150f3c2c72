"""Runs of several stored steps that can be stopped anywhere and started again.

A small dataset in the run's folder records every finished step and where its output lies. A step writes
to a folder of its own, so what a stopped attempt left behind is never read and never doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class StoredRun:
    """The steps of one run, kept under ``root``. A finished step isn't repeated by a later attempt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.finished = {r["step"]: r["path"] for r in read_if_present(spark, f"{self.root}/_steps", "step string, path string").collect()}

    def step(self, name: str, write: Callable[[str], object]) -> str:
        """The folder with the output of ``write(folder)``, which runs only if no attempt has finished it."""
        if name not in self.finished:
            path = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
            write(path)
            self.spark.createDataFrame([(name, path)], "step string, path string").coalesce(1).write.mode("append").parquet(f"{self.root}/_steps")
            self.finished[name] = path
        return self.finished[name]
