"""WARC archives of web pages: writing captures and assembling their records again.

Each capture is three records: the request, the response (or a revisit of an equal payload) and metadata.
Request and metadata name the response in ``WARC-Concurrent-To``; reading joins the three by that name and
gives one nested row per capture.  Spark's text sink writes the archives, so lost tasks leave no half file.
Payloads are deflated while rows are shuffled, because they make up most of the disk that both ways need.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.common import add_columns

END = "\r\n\r\n"  # ends a record, and divides headers from what follows
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = "record_id string, kind string, concurrent_to string, uri string, digest string, bytes bigint, " \
         "payload binary, fields map<string,string>"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1, eight characters from each ten hexadecimal digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), DIGITS, BASE32)


def _deflate(payload: bytes | pa.Buffer) -> bytes:
    return zlib.compress(payload, 1)


def _recoded(rows: DataFrame, column: str, change: Callable[[pa.Buffer], bytes]) -> DataFrame:
    """``rows`` with ``change`` applied to the bytes of ``column``, which becomes binary; nulls stay.

    Few bytes are taken at a time, as inflating can make a thousand times as many of them.
    """
    def compute(values: pa.Array) -> list:
        return [pa.array([change(v.as_buffer()) if v.is_valid else None for v in values], pa.binary())]

    return add_columns(rows, column, [T.StructField(column, T.BinaryType())], lambda: compute, limit=1 << 18)


def _record(kind: Column | str, name: Column, headers: list[Column], media: str, block: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), name), *headers,
             F.lit(f"Content-Type: {media}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_captures(pages: DataFrame, path: str, date: str = "2013-03-31T00:00:00Z", revisit_bytes: int = 0,
                   captures_per_file: int = 2000) -> None:
    """Writes one capture per row of ``pages`` (page_id, url, html) to gzip archives in ``path``.

    Of equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest page_id is a response
    and the others revisit it.  A null html is an empty payload; a null url leaves its header out.  A row
    repeated exactly is the same capture: it has the same record names and is assembled once.
    """
    html = F.coalesce("html", F.lit(""))
    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    rows = pages.select(F.col("page_id").cast("string").alias("page"), "page_id", uri.alias("uri"), html.alias("html"),
                        payload_digest(html).alias("digest"), F.octet_length(html).alias("size"))
    # Only payloads that occur again have a row here.
    first = (rows.where(F.col("size") >= revisit_bytes).groupBy("digest", "size")
             .agg(F.min(F.struct("page_id", "uri")).alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    name = lambda kind, page, uri, digest: F.concat(
        F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.concat_ws("\x01", F.lit(kind), page, F.coalesce(uri, F.lit("-")), digest)),
                                              "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    rows = _recoded(_recoded(rows, "html", _deflate).join(first, ["digest", "size"], "left"), "html", zlib.decompress)
    rows = rows.withColumn("html", F.col("html").cast("string"))
    again = F.col("original").isNotNull() & ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    response = name("response", F.coalesce("page", F.lit("-")), F.col("uri"), F.col("digest"))
    header = lambda label, value: F.concat(F.lit(f"{label}: "), value)
    shared = [header("WARC-Date", F.lit(date)), header("WARC-Target-URI", F.col("uri"))]
    original = name("response", F.coalesce(F.col("original.page_id").cast("string"), F.lit("-")), F.col("original.uri"), F.col("digest"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.col("size").cast("string"), F.lit(END), F.when(again, "").otherwise(F.col("html")))
    facts = F.concat_ws("\r\n", header("page_id", F.col("page")),
                        F.when(again, header("refers_to", F.col("original.page_id").cast("string"))))
    side = [*shared, header("WARC-Concurrent-To", response)]
    ask = F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{END}"))
    records = [
        _record("request", name("request", F.coalesce("page", F.lit("-")), F.col("uri"), F.col("digest")), side, "application/http;msgtype=request", ask),
        _record(F.when(again, "revisit").otherwise("response"), response,
                [*shared, header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                 F.when(again, header("WARC-Refers-To", original))], "application/http;msgtype=response", answer),
        _record("metadata", name("metadata", F.coalesce("page", F.lit("-")), F.col("uri"), F.col("digest")), side, "application/warc-fields", facts),
    ]
    (rows.select(F.concat_ws(END, *records).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", captures_per_file).text(path))


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, by their stated lengths; payloads may hold anything."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        split = data.index(b"\r\n\r\n", start)
        headers = _fields(data[start:split].split(b"\r\n", 1)[1])
        at = split + 4 + int(headers["content-length"])
        block = data[split + 4:at]
        row = {"record_id": headers["warc-record-id"], "kind": headers["warc-type"], "uri": headers.get("warc-target-uri"),
               "concurrent_to": headers.get("warc-concurrent-to")}
        if row["kind"] in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            row["digest"] = headers["warc-payload-digest"].removeprefix("sha1:")
            row["bytes"] = int(_fields(http)["content-length"])
            if row["kind"] == "response":
                found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if (found, len(payload)) != (row["digest"], row["bytes"]):
                    raise ValueError(f"{row['record_id']}: the payload doesn't match its digest or length")
                row["payload"] = payload
        elif row["kind"] == "metadata":
            row["fields"] = list(_fields(block).items())
        yield row


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {k.strip().lower(): v.strip() for k, sep, v in pairs if sep}


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``request``, ``response`` and ``metadata``.

    A struct is null where the archives lack that record.  ``response.payload`` is null for revisits.
    """
    schema = pa.schema([("record_id", pa.string()), ("kind", pa.string()), ("concurrent_to", pa.string()), ("uri", pa.string()),
                        ("digest", pa.string()), ("bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_archive(gzip.decompress(content.as_py())):
                    if "payload" in row:
                        row["payload"] = _deflate(row["payload"])
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(parse, RECORD)
    of = lambda column, *kinds: F.max(F.when(F.col("kind").isin(*kinds), F.col(column)))
    flat = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("record_id", "request").alias("q_id"), of("uri", "request").alias("q_uri"),
        of("kind", "response", "revisit").alias("r_kind"), of("uri", "response", "revisit").alias("r_uri"),
        of("digest", "response", "revisit").alias("r_digest"), of("bytes", "response", "revisit").alias("r_bytes"),
        of("payload", "response").alias("r_payload"), of("record_id", "metadata").alias("m_id"),
        F.max(F.when(F.col("kind") == "metadata", F.col("fields")["page_id"])).alias("m_page"),
        F.max(F.when(F.col("kind") == "metadata", F.col("fields")["refers_to"])).alias("m_refers"))
    return _recoded(flat, "r_payload", zlib.decompress).select(
        "capture_id",
        F.when(F.col("q_id").isNotNull(), F.struct(F.col("q_id").alias("record_id"), F.col("q_uri").alias("uri"))).alias("request"),
        F.when(F.col("r_kind").isNotNull(), F.struct(
            F.col("r_kind").alias("kind"), F.col("r_uri").alias("uri"), F.col("r_digest").alias("digest"),
            F.col("r_bytes").alias("bytes"), F.col("r_payload").alias("payload"))).alias("response"),
        F.when(F.col("m_id").isNotNull(), F.struct(
            F.col("m_id").alias("record_id"), F.col("m_page").cast("bigint").alias("page_id"),
            F.col("m_refers").cast("bigint").alias("refers_to"))).alias("metadata"))
