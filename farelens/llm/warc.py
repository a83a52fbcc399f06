"""Web archives that keep each repeated payload once.

Headers are grouped by payload digest. Of equal payloads one is written as a
response; the others become revisit records that refer to it and carry no
payload. Archives are gzip-compressed WARC 1.1 files; a page's key travels in a
header of its own.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always written in full: a revisit record would hardly be shorter.
MIN_REVISIT_BYTES = 1000
#: Records in one archive file, so that a reader can hold a file in memory.
RECORDS_PER_FILE = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"
#: Payload bytes that a reader passes on at a time.
_BATCH_BYTES = 4 << 20


def _header(name: str, value: Column) -> Column:
    """One header line; a null value leaves the line out, and line breaks within a value become spaces."""
    return F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), "\r\n", "  "), F.lit("\r\n"))


def _record_id(page: Column, digest: Column, copy: Column) -> Column:
    """A URN that names a record by its page, payload and number among equal ones."""
    h = F.md5(F.concat_ws("|", page.cast("string"), digest, copy.cast("string")).cast("binary"))
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record for each row of ``pages`` to gzip-compressed archives in the new folder ``path``.

    Of equal payloads of at least MIN_REVISIT_BYTES the row with the largest key
    is the response (nulls come last); repeated rows get one record each. A null
    payload is empty. ``date`` is the records' WARC-Date.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": F.sha1("body"), "bytes": F.octet_length("body")})
    large = F.col("bytes") >= MIN_REVISIT_BYTES
    # One payload for each digest survives the first half of this aggregation, on the machine that read it.
    originals = rows.where(large).groupBy("digest").agg(F.max(F.struct(F.col("page").isNotNull(), "page", "url", "body", "bytes")).alias("o"))
    small = rows.where(~large).withColumn("copy", F.monotonically_increasing_id())
    headers = rows.where(large).groupBy("digest", "page", "url", "bytes").agg(F.count("*").alias("rows"))
    chosen = rows.where(large).groupBy("digest").agg(F.max(F.struct(F.col("page").isNotNull(), "page", "url")).alias("o"), F.count("*").alias("all")).where("all > 1")
    same = F.col("page").eqNullSafe(F.col("o.page")) & F.col("url").eqNullSafe(F.col("o.url"))
    repeats = headers.join(chosen, "digest").withColumn("rows", F.col("rows") - same.cast("long")).where("rows > 0")
    revisits = repeats.select("page", "url", "digest", "bytes", F.col("o.page").alias("origin"), F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy"))

    def record(kind: str, own: DataFrame, copy: Column, extra: list[Column], content: Column) -> DataFrame:
        http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(_END))
        length = F.octet_length(http) + F.octet_length(content)
        lines = [
            F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {date}\r\nContent-Type: application/http;msgtype=response\r\n"),
            _header("WARC-Record-ID", _record_id(F.col("page"), F.col("digest"), copy)), _header("WARC-Target-URI", F.col("url")),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), _header("X-Page-ID", F.col("page")), *extra,
        ]
        # The blank line after the headers ends them; the writer adds the two that end a record.
        text = F.concat(F.concat_ws("", *lines, F.lit("Content-Length: "), length.cast("string"), F.lit(_END), http).cast("binary"), content)
        return own.select(text.cast("string").alias("value"))

    refers = [F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\n"), _header("WARC-Refers-To", _record_id(F.col("origin"), F.col("digest"), F.lit(0))), _header("X-Refers-To-Page-ID", F.col("origin"))]
    responses = originals.select("o.page", "o.url", "o.body", "o.bytes", "digest")
    records = record("response", responses, F.lit(0), [], F.col("body")).union(record("response", small, F.concat(F.lit("s"), "copy"), [], F.col("body")))
    records = records.union(record("revisit", revisits, F.col("copy"), refers, F.lit(b"")))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record headers, HTTP headers and payload of each record of a gzip-compressed archive, by their lengths."""
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))

    def headers(of: io.BufferedIOBase) -> dict[str, str]:
        found = {}
        while line := of.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            found[name.lower()] = value
        return found

    while version := file.readline():
        if not version.strip():
            continue  # blank lines end the record before
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        own = headers(file)
        block = io.BytesIO(file.read(int(own["content-length"])))
        block.readline()
        yield own, headers(block), block.read()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: page key as text, url, type, digest, payload (null for revisits) and its full length."""
    schema = "page_id string, url string, record_type string, payload_digest string, refers_to string, payload_bytes long, payload binary"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for own, http, payload in parse_archive(content.as_py()):
                    revisit = own["warc-type"] == "revisit"
                    rows.append((own.get("x-page-id"), own.get("warc-target-uri"), own["warc-type"], own["warc-payload-digest"].removeprefix("sha1:"), own.get("x-refers-to-page-id"), int(http["content-length"]), None if revisit else payload))
                    held += len(payload)
                    if held > _BATCH_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` of ``read_archives`` with every revisit's payload taken from the response it refers to."""
    revisited = records.where("record_type = 'revisit'").select("payload_digest").distinct()
    full = records.where("record_type = 'response'").join(revisited, "payload_digest", "left_semi")
    full = full.groupBy("payload_digest").agg(F.first("payload").alias("original"))
    return records.join(full, "payload_digest", "left").withColumn("payload", F.coalesce("payload", "original")).select(records.columns)


def new_archive_path(folder: str) -> str:
    """A folder below ``folder`` that no other run uses."""
    return f"{folder.rstrip('/')}/archives-{uuid.uuid4().hex}"
