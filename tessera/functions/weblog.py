"""Fields of web server access-log lines (combined log format)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ip - - [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD path HTTP/1.1" status bytes "referrer" "agent"
ACCESS_LINE = (
    r'^(\S+) - - \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] '
    r'"(\S+) (\S+) HTTP/1\.1" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "(.*)"$'
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
# Field separator for the one-pass extraction; the marker at the front tells a rewritten line from
# an unchanged one.
SEP = "\u0001"
MARK = "\u0002\u0003"
GROUPS = 11


def with_access_fields(df: DataFrame, line: str = "line", out: str = "request") -> DataFrame:
    """Add struct column ``out`` with the typed request fields of ``line``, or null when the line
    does not fit the format.

    One regular-expression pass rewrites a fitting line into its fields joined by a control
    character; the split parts are computed once (a separate projection) and then typed.
    request_time is the written clock time minus the written offset (UTC), path_decoded decodes
    percent-escapes as UTF-8 ('+' stays '+'), and bytes is null for '-'.
    """
    c = F.col(line)
    template = MARK + SEP.join(f"${i}" for i in range(1, GROUPS + 1))
    rewritten = F.regexp_replace(c, ACCESS_LINE, template)
    fits = rewritten.startswith(MARK) & ~c.startswith(MARK)
    staged = df.withColumn("__parts", F.when(fits, F.split(F.substring(rewritten, len(MARK) + 1, 1 << 30), SEP, -1)))

    def g(n: int) -> Column:
        return F.col("__parts").getItem(n - 1)

    staged = staged.withColumn("__local", F.try_to_timestamp(g(2), F.lit(TIME_FORMAT)).cast("timestamp_ntz"))
    sign = F.when(g(3) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (g(4).cast("int") * 60 + g(5).cast("int"))
    path = g(7)
    raw_bytes = g(9)
    fields = F.struct(
        g(1).alias("ip"),
        F.timestamp_add("MINUTE", -offset_minutes, F.col("__local")).alias("request_time"),
        g(6).alias("method"),
        path.alias("path"),
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("path_decoded"),
        g(8).cast("int").alias("status"),
        F.when(raw_bytes != "-", raw_bytes.cast("bigint")).alias("bytes"),
        g(11).alias("agent"),
    )
    return (staged.withColumn(out, F.when(F.col("__local").isNotNull(), fields))
            .drop("__parts", "__local"))
