"""Web archives without repeated payloads.

Records of equal payload are resolved by digest: one stays a response, the
others become revisit records that refer to it. Headers alone decide this;
payloads move once, to be written. Archives are plain WARC 1.1 text parts,
gzipped, which Spark writes and reads, so any shared store will do.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.rows import to_arrow

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Base-32 digits in the order of ``conv``, and in that of RFC 4648.
DIGITS, RFC_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_ID = "urn:record:"


def sha1_base32(payload: Column) -> Column:
    """The upper-case base-32 SHA-1 digest, from five hex digits at a time."""
    digest = F.sha1(payload)
    return F.translate(F.concat(*[F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]),
                       DIGITS, RFC_DIGITS)


def resolve_revisits(records: DataFrame, id_col: str, payload_col: str, min_bytes: int = 0) -> DataFrame:
    """``records`` with ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.

    Among records whose payloads are equal and of at least ``min_bytes``
    bytes, the one with the largest id is a ``response`` and the others are
    ``revisit`` records of it. A null payload is empty. Rows that repeat the
    response's id are responses too; so are rows without an id."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    made = ["payload_bytes", "payload_digest", "record_type", "refers_to"]
    known = records.drop(*made).withColumn("payload_bytes", F.octet_length(payload).cast("bigint")).withColumn(
        "payload_digest", sha1_base32(payload))
    last = known.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.max(id_col).alias("__last"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    older = F.coalesce(F.col("__last") != F.col(id_col), F.lit(False)) & (F.col("payload_bytes") >= min_bytes)
    return known.join(last, "payload_digest", "left").select(
        *[c for c in known.columns if c != "payload_digest"], "payload_digest",
        F.when(older, "revisit").otherwise("response").alias("record_type"),
        F.when(older, F.col("__last")).alias("refers_to"))


def write_archives(records: DataFrame, path: str, id_col: str, url_col: str, payload_col: str,
                   content_type: str = "text/html; charset=utf-8", records_per_file: int = 5000) -> None:
    """Writes resolved records as WARC files to the new folder ``path``. Each
    record gets fresh headers; a revisit keeps the headers of its HTTP reply,
    with the payload's length, but no payload. White space in an address is
    escaped, and a null address becomes ``about:blank``."""
    end = "\r\n"
    url = F.coalesce(F.regexp_replace(url_col, r"\s", "%20"), F.lit("about:blank"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: {content_type}{end}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(end + end))
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, F.lit(b"")).otherwise(F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")))
    refers = F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{end}WARC-Refers-To: <{RECORD_ID}"),
                                      F.col("refers_to").cast("string"), F.lit(f">{end}"))).otherwise("")
    head = F.concat(
        F.lit(f"WARC/1.1{end}WARC-Type: "), F.col("record_type"),
        F.lit(f"{end}WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.lit(f">{end}WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{end}WARC-Target-URI: "), url, F.lit(f"{end}WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.lit(end), refers, F.lit(f"Content-Type: application/http; msgtype=response{end}Content-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit(end + end), http)
    # a record ends with two line ends, which the text writer puts after each row
    records.select(F.concat(head.cast("binary"), body).cast("string").alias("value")).write.option(
        "lineSep", end + end).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_archive(data: bytes):
    """The records of a gzipped WARC file: headers, HTTP headers and payload."""
    with gzip.open(io.BytesIO(data)) as source:
        while line := source.readline():
            if not line.strip():
                continue
            headers = _headers(source)
            block = source.read(int(headers["content-length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            yield headers, _headers(io.BytesIO(http.partition(b"\r\n")[2])), payload


def _headers(source) -> dict[str, str]:
    found = {}
    while line := source.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``: ``record_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` (of
    the full payload, for revisits too) and ``payload`` (null for revisits)."""
    schema = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
              "payload_bytes bigint, payload binary")
    target = to_arrow(spark, schema)

    def identity(value: str | None) -> str | None:
        return value.strip("<>").removeprefix(RECORD_ID) if value else None

    def run(batches):
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for warc, http, payload in parse_archive(data.as_py()):
                    kind = warc["warc-type"]
                    rows.append((identity(warc["warc-record-id"]), warc.get("warc-target-uri"), kind,
                                 identity(warc.get("warc-refers-to")),
                                 warc.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 int(http.get("content-length", len(payload))), None if kind == "revisit" else payload))
                    if len(rows) == 500:
                        yield _batch(rows, target)
                        rows = []
                if rows:
                    yield _batch(rows, target)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                                      schema=schema)
