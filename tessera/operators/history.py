"""History of changing rows: earlier assignments from two snapshots, and validity times of all versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def capture_history(old: DataFrame, new: DataFrame, key: str, tracked: Sequence[str], start_col: str,
                    as_of: dt.date | str, previous: DataFrame | None = None) -> DataFrame:
    """History rows for keys whose tracked columns changed (nulls compared as values).

    Each row holds the key, ``start_date`` (the latest earlier ``end_date`` in ``previous`` for
    that key, else the old row's ``start_col``), ``end_date`` = ``as_of`` and the old values.
    """
    o = old.select(key, start_col, *[F.col(c).alias(f"__old_{c}") for c in tracked])
    n = new.select(key, *[F.col(c).alias(f"__new_{c}") for c in tracked])
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(f"__old_{c}").eqNullSafe(F.col(f"__new_{c}"))
    joined = o.join(n, key, "inner").filter(changed)
    start = F.col(start_col)
    if previous is not None:
        last_end = previous.groupBy(key).agg(F.max("end_date").alias("__last_end"))
        joined = joined.join(last_end, key, "left")
        start = F.coalesce(F.col("__last_end"), start)
    return joined.select(
        F.col(key), start.cast("date").alias("start_date"), F.lit(as_of).cast("date").alias("end_date"),
        *[F.col(f"__old_{c}").alias(c) for c in tracked])


def validity_intervals(versions: DataFrame, key: str, since: str) -> DataFrame:
    """Number each key's versions from 1 in the order of ``since`` (null first) and add when each was valid.

    Adds ``version``, ``valid_from`` (the version's own ``since``), ``valid_to`` (the next version's, null for
    the last) and ``is_current``. Exact repeated rows are one version.
    """
    in_order = Window.partitionBy(key).orderBy(F.col(since).asc_nulls_first())
    numbered = versions.distinct().withColumns({
        "version": F.row_number().over(in_order), "valid_to": F.lead(since).over(in_order),
        "is_current": F.lead(F.lit(True)).over(in_order).isNull()})
    return numbered.withColumnRenamed(since, "valid_from")
