"""Loading files into tables that already hold rows: each file once, or in place of the rows there."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import warehouse as wh
from tessera.sources.runs import read_if_present

#: The partition column that keeps each load's rows apart, and its value for rows that were there before.
LOAD, FIRST_LOAD = "load_id", "first"
LEDGER = "load_id string, file string"


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files in a folder and its sub-folders; their content isn't read."""
    return sorted(r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path").collect())


def create_loaded_table(df: DataFrame, table: str, path: str) -> None:
    """Store ``df`` as a table that later loads can add to."""
    wh.save_table(df.withColumn(LOAD, F.lit(FIRST_LOAD)), table, path, partition_by=[LOAD])


def append_new_files(spark: SparkSession, table: str, folder: str, read: Callable[[Sequence[str]], DataFrame], ledger: str) -> int:
    """Add the rows of all files in ``folder`` that ``table`` doesn't hold yet; returns the number of loads made.

    ``ledger`` is a small dataset kept with the table. It names a load's files before their rows are written
    to a partition of their own, and the load once more, without a file, when it is complete. A load that was
    stopped is written again into the same partition, so no file's rows are lost or doubled. The files stay.
    """
    entries = read_if_present(spark, ledger, LEDGER).collect()
    complete = {e["load_id"] for e in entries if e["file"] is None}
    open_loads: dict[str, list[str]] = {}
    for entry in entries:
        if entry["load_id"] not in complete:
            open_loads.setdefault(entry["load_id"], []).append(entry["file"])

    def note(rows: list[tuple[str, str | None]]) -> None:
        spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(ledger)

    new = sorted(set(files_in(spark, folder)) - {e["file"] for e in entries})
    if new:
        name = uuid.uuid4().hex
        note([(name, file) for file in new])
        open_loads[name] = new
    for name, files in open_loads.items():
        wh.insert_static_partition(spark, read(files), table, {LOAD: name}, overwrite=True)
        note([(name, None)])
    return len(open_loads)


def replace_with_files(spark: SparkSession, table: str, root: str, folder: str, read: Callable[[Sequence[str]], DataFrame]) -> None:
    """Put the rows of all files in ``folder`` in place of the rows of ``table``, as a new version under ``root``."""
    wh.publish_version(read(files_in(spark, folder)), table, root)
