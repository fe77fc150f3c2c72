"""Turning missing-value tokens into real nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_tokens(df: DataFrame, string_token: str | None = "n/a", other_token=None) -> DataFrame:
    """Replace ``string_token`` in text columns (exact match) and ``other_token`` in the others by null."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            if string_token is not None:
                c = F.nullif(c, F.lit(string_token))
        elif other_token is not None:
            c = F.nullif(c, F.lit(other_token).cast(field.dataType))
        out.append(c.alias(field.name))
    return df.select(*out)
