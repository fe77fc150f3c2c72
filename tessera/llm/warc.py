"""Web archives in the WARC 1.1 format, with repeated payloads stored once as revisit records.

The headers of all records are shuffled by payload digest. Of each group of equal payloads one
record keeps its payload and the others become revisit records that refer to it. Archives are
written with fresh headers, one gzip member per record, and read back with every revisit joined to
its original response.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import stored, whole_text
from tessera.session import fresh_dir
from tessera.tables import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload binary")

_RECORD_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload", pa.binary())])
# A gzip member that holds nothing. Its last byte is zero.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def record_uri(key: str | None, digest: str) -> str:
    """The record id: names a source row by its key (null: no key) and its payload digest."""
    name = "none" if key is None else "key-" + quote(key, safe="")
    return f"<urn:x-record:{name}:{digest}>"


def record_key(uri: Column) -> Column:
    """The key inside a record id."""
    name = F.regexp_extract(uri, "^<urn:x-record:([^:]*):", 1)
    return F.when(name.startswith("key-"), F.url_decode(F.substring(name, 5, 2**31 - 1)))


def gzip_member(record: bytes) -> bytes:
    """One record as a gzip member without its last byte, which is always zero.

    Spark's text writer ends each value with a separator. Set to the zero byte it completes the
    member, so the files hold nothing but gzip members. A member whose own last byte is not zero
    (a record of 16 MiB or more) gets an empty member after it.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    return (member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1]


def format_record(key: str | None, url: str | None, payload: bytes, digest: str, original: str | None,
                  original_url: str | None, revisit: bool, date: str) -> bytes:
    """A response record with its payload, or a revisit record that refers to ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_uri(key, digest)),
               ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + digest),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if revisit:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_uri(original, digest))]
        if original_url is not None:
            headers.append(("WARC-Refers-To-Target-URI", quote(original_url, safe="!#$%&'()*+,/:;=?@[]~")))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one gzip-compressed archive, in the order of ``RECORD_FIELDS``.

    Raises ValueError if a response does not match its payload digest or a record is cut off.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)), 1 << 16)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) != length or stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record is cut off")
        digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
        payload = None if kind == "revisit" else block.partition(b"\r\n\r\n")[2]
        if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
        yield (headers["warc-record-id"], kind, headers.get("warc-target-uri"), headers.get("warc-refers-to"),
               digest, payload)


def find_revisits(headers: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """The records that repeat another's payload, each with the record it refers to.

    ``headers`` has columns ``id``, ``url``, ``sha1`` and ``size``. Of equal payloads of at least
    ``min_payload_bytes`` bytes the record with the largest id stays a response; so do rows that
    repeat that id.
    """
    originals = stored(headers.filter(F.col("size") >= min_payload_bytes).groupBy("sha1")
                       .agg(F.max(F.struct("id", "url")).alias("original"), F.count(F.lit(1)).alias("copies"))
                       .filter("copies > 1").drop("copies"), "originals")
    # Both sides come ready to the join and nothing is grouped after it, so Spark can split a frequent payload.
    return (headers.select("id", "sha1").distinct().join(originals, "sha1")
            .filter(~F.col("id").eqNullSafe(F.col("original.id")))
            .select("id", "sha1", F.col("original.id").alias("original_id"), F.col("original.url").alias("original_url")))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_payload_bytes: int = 0, records_per_file: int = 50_000) -> None:
    """Write one record per row below ``path``, repeated payloads as revisit records.

    Null payloads count as empty, null ids as smaller than all others, and a null url leaves out
    its header. An empty table writes no record.
    """
    payload = whole_text(F.col(payload_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("sha1"))
    headers = stored(rows.select("id", "url", "sha1", F.octet_length("payload").alias("size")), "archive-headers")
    revisits = stored(find_revisits(headers, min_payload_bytes), "revisits").withColumnsRenamed(
        {"id": "revisit_id", "sha1": "revisit_sha1"})
    match = F.col("id").eqNullSafe(F.col("revisit_id")) & (F.col("sha1") == F.col("revisit_sha1"))
    joined = rows.join(revisits, match, "left").select(
        F.col("id").cast("string"), "url", "payload", "sha1", F.col("original_id").cast("string"), "original_url",
        F.col("revisit_sha1").isNotNull().alias("revisit"))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for key, url, text, sha1, original, original_url, revisit in zip(*batch.columns, strict=True):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                packed.append(gzip_member(format_record(
                    key.as_py(), url.as_py(), text.as_buffer().to_pybytes(), digest, original.as_py(),
                    original_url.as_py(), revisit.as_py(), date)))
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["member"])

    (joined.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, with the columns of ``RECORD_FIELDS``.

    A task holds one compressed archive and one record at a time.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for record in parse_records(archive.as_buffer().to_pybytes() if archive.is_valid else b""):
                    rows.append(record)
                    held += len(record[-1] or b"")
                    if held > 8 << 20 or len(rows) >= 5_000:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD_SCHEMA)], schema=_RECORD_SCHEMA)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD_SCHEMA)], schema=_RECORD_SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_FIELDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join every revisit record to its original response.

    Takes records with ``record_id``, ``record_type``, ``refers_to`` and any columns of the
    response, and returns them with the response's columns filled in on its revisits.
    """
    own = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    filled = [c for c in records.columns if c not in own]
    originals = stored(records.filter("record_type = 'response'").select(
        F.col("record_id").alias("original"), *[F.col(c).alias(f"original_{c}") for c in filled]
    ).dropDuplicates(["original"]), "responses")
    responses = records.filter("record_type <> 'revisit'")
    revisits = records.filter("record_type = 'revisit'").join(
        originals, F.col("refers_to") == F.col("original"), "left").select(
        *own, *[F.col(f"original_{c}").alias(c) for c in filled])
    return responses.select(*own, *filled).unionByName(revisits)


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record with its full payload's size."""
    pages = read_table(spark, data_dir, "pages")
    path = fresh_dir(spark, "archives")
    write_archives(pages, path)
    read = read_archives(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    resolved = resolve_revisits(stored(read.drop("payload"), "archive-records"))
    kind = pages.schema["page_id"].dataType
    return resolved.select(record_key(F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                           "record_type", record_key(F.col("refers_to")).cast(kind).alias("refers_to"))
