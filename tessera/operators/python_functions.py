"""User functions over groups and partitions, for logic the built-in expressions cannot state.

Both run vectorised over Arrow batches in Python workers; Spark still partitions and shuffles
the work. Prefer built-in Column expressions wherever they suffice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame


def apply_per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str) -> DataFrame:
    """Turn each group into zero or more rows with ``fn(group_frame) -> frame``.

    A group is handed to one Python call as a whole, so use this only where a group has a known
    size bound (a dimension's categories, say), never on a key that may hold a large share of
    the rows.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def apply_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run ``fn(key, batches)`` once per group; it gets the group's rows sorted by ``order``, in batches.

    A group of any size passes through its task in pieces, so ``fn`` should keep a running state and not the
    rows. It yields any number of frames that fit ``schema``, and may stop reading early. Null keys form
    a group like any other value.
    """
    keys = list(keys)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            for _, piece in batch.groupby(keys, dropna=False, sort=False):
                first = piece[keys].iloc[0]
                yield tuple(None if pd.isna(v) else v for v in first), piece

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, group in groupby(pieces(batches), key=itemgetter(0)):
            yield from fn(key, (piece for _, piece in group))

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(per_partition, schema)


def apply_per_partition(df: DataFrame, setup: Callable[[], object],
                        fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``setup()`` once per partition, then ``fn(state, batch)`` on each Arrow batch of it,
    emitting any number of rows per batch."""
    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        for batch in batches:
            yield fn(state, batch)
    return df.mapInPandas(per_partition, schema)
